"""NULLs, repeats and empty files where they change what a job returns."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import cleaning, ordering, reshape
from ledgerloom.plans import payroll


def test_median_needs_no_size_switch(spark):
    draw = random.Random(6)
    values = [round(draw.lognormvariate(3, 2), 2) for _ in range(5_000)] + [7.0] * 500 + [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    expected = statistics.median(v for v in values if v is not None and v == v)
    assert ordering.exact_median(df, "v") == pytest.approx(expected)
    assert ordering.exact_median(df.where("v IS NULL"), "v") is None


def test_equal_rows_of_different_files_stay(spark):
    df = spark.createDataFrame([("a", 2, "x"), ("a", 3, "x"), ("b", 2, "x")], "source_file string, row_no long, v string")
    kept = cleaning.drop_duplicates(df).frame
    assert sorted(map(tuple, kept.collect())) == [("a", 2, "x"), ("b", 2, "x")]


def test_pivot_with_a_blank_heading_and_a_text_sum(spark):
    df = spark.createDataFrame([("x", "p", 1.0, "t"), ("x", None, 2.0, "t")], "k string, c string, v double, t string")
    with pytest.warns(UserWarning, match="t is not numeric"):
        wide = reshape.pivot(df, ["k"], "c", [("v", "sum"), ("t", "sum")], bare_headings=True)
    assert wide.first().asDict() == {"k": "x", "p": 1.0, "(blank)": 2.0}


def test_a_file_that_cleans_to_nothing_replaces_its_rows(spark, sf_dir, tmp_path):
    target = str(tmp_path / "payroll")
    rows = payroll.payroll(spark, sf_dir)
    names = [r[0] for r in rows.where("source_file IS NOT NULL").select("source_file").distinct().orderBy("source_file").take(2)]
    rows = rows.where(F.col("source_file").isin(names)).checkpoint()
    payroll.upsert_files(spark, rows, target)
    assert {r[0] for r in payroll.read_cleaned_table(spark, target).select("source_file").distinct().collect()} == set(names)
    blank = rows.where(F.col("source_file") == names[0]).select(
        *[F.col(c) if c in ("source_file", "row_no") else F.lit(None).cast("string").alias(c) for c in rows.columns])
    payroll.upsert_files(spark, blank, target)
    left = payroll.read_cleaned_table(spark, target).where(F.col("source_file") == names[0])
    assert left.count() == payroll.cleaned_payroll(blank).count()


def test_every_format_that_reads_a_text_is_found(spark):
    from ledgerloom.functions.dates import DATE_FORMAT_CATALOGUE, date_readings, parse_date

    texts = ["01-02-2025", "31/02/2025", "13/12/2025", "12-13-2025", "05-Aug-24", "05-AUG-1969", "05 May 2024", "05 august 2024",
             "2025-01-31", "2025/01/31", "08-2024", "Aug-2024", "01-02-69", "01-02-68", "01-02-2025 10:30", "2025-01-02 23:59:59",
             "2025-01-02 24:00:00", " 01-02-2025", "1-2-2025", "", None, "Septembers", "99", "B", "01-xyz-2024", "01-02-2025\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    each = [parse_date("t", f).alias(f"f{i}") for i, f in enumerate(DATE_FORMAT_CATALOGUE)]
    for row in df.select(date_readings("t").alias("found"), *each).collect():
        assert [tuple(r) for r in row["found"]] == [(i, d) for i, d in enumerate(row[1:]) if d is not None]
