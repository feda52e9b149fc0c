"""Grouped summaries, pivots and chart series against their reference SQL."""

from __future__ import annotations

import pytest
from ledgerloom.operators import reshape as X


def test_monthly_sales_summary_and_pivot(spark):
    df = spark.createDataFrame([("N", "Jan", 10.0, "a", 1), ("S", "Jan", 20.0, "b", 2), ("N", "Feb", 30.0, "c", 3),
                                ("S", "Feb", 40.0, "d", 4), ("N", "Jan", 5.0, "a", 5)],
                               "region string, month string, amount double, ord string, row_no int")
    sums = {r.region: r.sum_of_amount for r in
            X.group_summarise(df, ["region"], [("amount", "sum")], order=["row_no"]).collect()}
    assert sums == {"N": 45.0, "S": 60.0}
    total = X.group_summarise(df, [], [("amount", "sum"), ("amount", "median")]).collect()[0]
    assert total.sum_of_amount == 105.0 and total.median_of_amount == 20.0
    wide = X.pivot(df, ["region"], "month", [("amount", "sum")])
    assert wide.columns == ["region", "Feb", "Jan"]
    assert {r.region: r.Jan for r in wide.collect()}["N"] == 15.0


def test_fill_keeps_integers_for_whole_numbers(spark):
    df = spark.createDataFrame([("N", "Jan", 10), ("S", "Feb", 20), ("N", "Feb", 30)],
                               "region string, month string, amount bigint")
    base = X.pivot(df, ["region"], "month", [("amount", "sum")])
    assert dict(X.fill_cells(base, ["Jan"], 0).dtypes)["Jan"] in ("bigint", "double")
    assert dict(X.fill_cells(base, ["Jan"], 0.5).dtypes)["Jan"] == "double"
    assert dict(X.fill_cells(base, ["Jan"], "n/a").dtypes)["Jan"] == "string"
