"""Profiling, typing and contracts."""

from __future__ import annotations

import pytest
from ledgerloom.functions.text import is_blank
from ledgerloom.operators import contracts as K


def test_blank_includes_invisible_characters(spark):
    vals = ["Ana", "", "   ", " ", "​", None, "Bo"]
    df = spark.createDataFrame([(v,) for v in vals], "c string")
    assert [r.b for r in df.select(is_blank("c").alias("b")).collect()] == [False, True, True, True, True, True, False]


def test_contract_refuses_failing_dates(spark):
    df = spark.createDataFrame([("1", "2024-01-05", "1"), ("2", "not a date", "2"), ("3", "31/02/2025", None),
                                ("4", None, "3")], "emp_id string, joining_date string, bonus string")
    declared = {"emp_id": {"target_type": "id"}, "joining_date": {"target_type": "date", "date_format": "%Y-%m-%d"},
                "bonus": {"target_type": "numeric"}}
    fails = {r.column_name: r.failures for r in K.declaration_failures(df, declared, order=[]).collect()}
    assert fails == {"joining_date": 2, "bonus": 0}
    _, report, applied = K.load_declared(df, declared, order=[])
    assert not applied
    assert {r.column_name: r.status for r in report.collect()}["joining_date"] == "refused"
