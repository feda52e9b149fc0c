"""Exact medians of groups, against a plain sort."""

from __future__ import annotations

import random
import statistics

import pytest

from ledgerloom.operators.ordering import grouped_exact_median, value_slice


def test_equals_a_plain_sort(spark):
    draw = random.Random(1)
    groups = {
        None: [draw.uniform(-5, 5) for _ in range(400)], "even": [-1e300, 1e300], "odd": [3.0, -2.0, 0.0], "one": [7.5],
        "same": [4.0] * 9 + [5.0], "close": [1000 + i / 1e6 for i in range(1_001)], "tiny": [5e-324, 0.0, -5e-324, 1e-310],
        "large": [float("inf"), 1.0, 2.0], "spread": [draw.choice([-1, 1]) * 10 ** draw.uniform(-9, 9) for _ in range(3_000)]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("even", None), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    found = {r.g: r.m for r in grouped_exact_median(df, ["g"], "v", "m").collect()}
    assert found == {g: pytest.approx(statistics.median(values), rel=1e-15, abs=0) for g, values in groups.items()}


@pytest.mark.parametrize("kind", ["long", "decimal(20,4)", "int"])
def test_other_number_types(spark, kind):
    df = spark.range(1, 10).selectExpr("1 AS a", "CAST(NULL AS INT) AS b", f"CAST(id * id AS {kind}) AS v")
    assert [tuple(r) for r in grouped_exact_median(df, ["a", "b"], "v", "m").collect()] == [(1, None, 25.0)]


def test_slices_never_fall(spark):
    values = sorted([0.0, float("inf"), -float("inf")] + [s * m * 2.0 ** e for s in (-1, 1) for m in (1, 1.3, 1.9999999999999998)
                                                          for e in (-1074, -1022, -1, 0, 1, 52, 1000, 1023)])
    df = spark.createDataFrame([(i, v) for i, v in enumerate([*values, float("nan")])], "i int, v double")
    slices = [r.s for r in df.select("i", value_slice("v").alias("s")).orderBy("i").collect()]
    assert slices == sorted(slices)
