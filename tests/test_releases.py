"""Linked tables are released only if their links hold, and checked again when their keys change."""

from __future__ import annotations

import tempfile

import pytest

from ledgerloom.operators.relationships import Link
from ledgerloom.plans.releases import LINKS, ReleaseRefused, key_fingerprints, release_tables
from ledgerloom.sources.sinks import read_set

STAFF = Link("pay", "emp", "staff", "id")
MANAGER = Link("staff", "boss", "staff", "id")


def tables(spark, pay, staff):
    return {"pay": spark.createDataFrame(pay, "emp string, amount double"), "staff": spark.createDataFrame(staff, "id string, boss string")}


def test_a_broken_link_stops_the_release(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/set"
    staff = [("a", None), ("b", "a")]

    def release(pay, staff=staff, **options):
        found = release_tables(spark, tables(spark, pay, staff), [STAFF, MANAGER], target, **options).collect()
        return {r.child: (r.enforced, r.reason, r.checked) for r in found}

    assert release([("a", 1.0), ("b", 2.0)]) == {"pay.emp": (True, "ok", True), "staff.boss": (False, "cycle", True)}
    # Other amounts and another order leave the keys as they are.
    assert release([("b", 5.0), ("a", 7.0)]) == {"pay.emp": (True, "ok", False), "staff.boss": (False, "cycle", False)}
    with pytest.raises(ReleaseRefused, match="pay.emp -> staff.id: orphans"):
        release([("a", 1.0), ("z", 2.0)])
    with pytest.raises(ReleaseRefused, match="duplicate_parents"):
        release([("a", 1.0)], [*staff, ("a", "b")])
    assert {r.amount for r in read_set(spark, target)["pay"].collect()} == {5.0, 7.0}
    # A changed key is looked at again; the link may be given up on purpose.
    assert release([("a", 1.0), (None, 2.0)])["pay.emp"] == (True, "ok", True)
    assert release([("z", 1.0)], required=[])["pay.emp"] == (False, "orphans", True)
    assert set(read_set(spark, target)) == {"pay", "staff", LINKS}
    assert release([("a", 3.0)])["pay.emp"] == (True, "ok", True)


def test_fingerprints_tell_keys_apart(spark):
    prints = [key_fingerprints(tables(spark, [(k, 0.0) for k in keys], []), [STAFF])["pay.emp"]
              for keys in (["a", "b"], ["b", "a"], ["a", "a"], ["a", None], ["a", "b", None], [], ["ab"])]
    assert prints[0] == prints[1] and len(set(prints)) == 6
