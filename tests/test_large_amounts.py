"""Very large and very small amounts, and keys with many of them."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import is_plain_number, plain_number_or_zero, round_number
from ledgerloom.operators import reconcile as R


def test_doubles_are_read_as_numbers(spark):
    df = spark.createDataFrame([(12345678.9,), (0.0005,), (-2.5e10,), (None,)], "amount double")
    rows = df.select(is_plain_number("amount"), plain_number_or_zero("amount")).collect()
    assert [r[0] for r in rows] == [True, True, True, False]
    assert [r[1] for r in rows] == [Decimal("12345678.9"), Decimal("0.0005"), Decimal("-25000000000"), Decimal(0)]


def test_text_amounts_stay_strict(spark):
    df = spark.createDataFrame([(" 12.5 ",), ("1,200",), ("1E7",), ("NIL",)], "amount string")
    rows = df.select(F.when(is_plain_number("amount"), plain_number_or_zero("amount"))).collect()
    assert [r[0] for r in rows] == [Decimal("12.5"), None, None, None]


@pytest.mark.parametrize("direction", ["nearest", "up", "down"])
def test_numbers_without_decimal_places_stay_as_they_are(spark, direction):
    values = [1e20, -1e20, 2.0**53, 1e300]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in df.select(round_number("v", 2, direction)).collect()] == values


@pytest.mark.parametrize("most_rows", [20_000, 0])
def test_rows_of_cut_keys_match_as_in_plain_order(spark, monkeypatch, most_rows):
    monkeypatch.setattr(R, "WHOLE_KEY_ROWS", most_rows)
    pick = random.Random(most_rows)
    amounts = lambda n: [Decimal(pick.choice([0, 10**13, -10**17])) + Decimal(pick.randint(-9_000, 9_000)) / 100 for _ in range(n)]
    sides = {side: [(side, "f", i, pick.choice("ab"), a) for i, a in enumerate(amounts(300))] for side in ("left", "right")}
    schema = "side string, source_file string, row_no long, match_key string, a0 decimal(38,6)"
    found = R.row_match_status(R.match_rows(*[spark.createDataFrame(rows, schema) for rows in sides.values()], tolerance=0.3)).collect()
    free, expected = list(sides["right"]), {}
    for _, _, row, key, amount in sides["left"]:
        partner = next((r for r in free if r[3] == key and abs(r[4] - amount) <= Decimal("0.3")), None)
        if partner:
            free.remove(partner)
        expected[row] = partner and partner[2]
    assert {r.row_no: r.matched_row_no for r in found if r.side == "left"} == expected and any(expected.values())
    assert {(r.side, r.row_no): r.amount for r in found} == {(r[0], r[2]): float(r[4]) for rows in sides.values() for r in rows}
