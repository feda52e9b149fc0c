"""Order-dependent operators give the same rows however the input is partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from ledgerloom.functions.text import is_blank
from ledgerloom.operators import cleaning as C
from ledgerloom.operators.ordering import forward_fill


@pytest.fixture(scope="module")
def payroll(spark, sf_dir):
    # one row per sheet position, so the order is total and the results are fully determined
    df = spark.read.parquet(f"{sf_dir}/payroll_sheet.parquet")
    return df.dropDuplicates(["source_file", "row_no"])


@pytest.mark.parametrize("parts", [1, 7])
def test_skip_rows(payroll, parts):
    base = C.skip_rows(payroll, 1, 2).frame.toPandas()
    assert_same_rows(C.skip_rows(payroll.repartition(parts), 1, 2).frame.toPandas(), base)


@pytest.mark.parametrize("parts", [1, 7])
def test_forward_fill_with_small_buckets(payroll, parts):
    def run(df):
        missing = is_blank("department")
        out = forward_fill(df.select("source_file", "row_no", "department"), "department", missing,
                           ("source_file", "row_no"), width=4)
        return out.select("source_file", "row_no", F.coalesce(F.when(~missing, F.col("department")),
                                                              F.col("_filled")).alias("d")).toPandas()
    assert_same_rows(run(payroll.repartition(parts)), run(payroll))


def test_small_buckets_match_one_window(payroll):
    wide = C.skip_rows(payroll, 3, 4).frame.toPandas()
    from ledgerloom.operators.ordering import drop_edges
    narrow = drop_edges(payroll, ["source_file"], "row_no", 3, 4, width=2).toPandas()
    assert_same_rows(narrow, wide)
