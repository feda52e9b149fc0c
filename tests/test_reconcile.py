"""Reconciliation: key cleaning, sum and row matching, summaries, acceptance."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from ledgerloom.operators import reconcile as R
from ledgerloom.plans import gst

ORACLE_CASES = [
    (gst.gst_itc_reconciliation, gst.GST_SUMMARY_SQL, ["tax"]),
    (gst.reconcile_by_sum, gst.RECONCILE_BY_SUM_SQL, ["match_key"]),
    (gst.reconcile_annotate_rows, gst.ANNOTATED_IGST_ROWS_SQL, ["side", "source_file", "row_no"]),
    (gst.itc_acceptance, gst.ITC_ACCEPTANCE_SQL, ["source_file", "row_no"]),
    (gst.itc_status_counts, gst.ITC_STATUS_COUNTS_SQL, ["itc_availability"]),
    (gst.amount_column_gate, gst.AMOUNT_GATE_SQL, ["table_name", "column_name"]),
    (gst.build_match_key, gst.MATCH_KEY_WITH_RULES_SQL, ["source_file", "row_no"]),
    (gst.reconcile_ledgers, gst.RECONCILE_LEDGERS_SQL, ["pair"]),
    (gst.write_reconciliation, gst.WRITTEN_ROW_SETS_SQL, ["pair", "side", "source_file", "row_no"]),
]


@pytest.mark.parametrize("job,sql,keys", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql, keys):
    assert_same_rows(job(spark, sf_dir).toPandas(), duck.execute(sql).df(), keys)


def test_match_key_rules_and_cleaning(spark):
    df = spark.createDataFrame([("Acme Pvt. Ltd", "inv/01"), (None, "--"), ("a b", "x-1")], "name string, inv string")
    rules = [("PVT.", "PRIVATE"), ("", "ignored"), ("ltd", "LTD")]
    got = [r.k for r in df.select(R.match_key(["name", "inv"], rules).alias("k")).collect()]
    assert got == ["ACMEPRIVATELTD-INV01", "-", "AB-X1"]


def _sides(spark, left_rows, right_rows):
    schema = "source_file string, row_no bigint, k string, amt string"
    left = R.prepare_side(spark.createDataFrame(left_rows, schema), "left", ["k"], ["amt"])
    right = R.prepare_side(spark.createDataFrame(right_rows, schema), "right", ["k"], ["amt"])
    return left, right


def test_sum_tolerance_and_one_sided_keys(spark):
    left, right = _sides(spark,
                         [("f", 2, "A", "60"), ("f", 3, "A", "40"), ("f", 4, "B", "0.5")],
                         [("g", 5, "A", "101"), ("g", 6, "C", "30")])
    pairs = [R.AmountPair("amt", "amt", "amt")]
    status = R.pair_key_status(R.key_totals(left, right, 1), pairs, 1.0)
    got = {r.match_key: r.status for r in status.collect()}
    assert got == {"A": R.RECONCILED, "B": R.RECONCILED, "C": R.UNRECONCILED}
    summary = R.summarise_pairs(status).collect()[0]
    assert summary.unreconciled_right == -30.0
    assert summary.reconciled_left + summary.unreconciled_left == summary.left_total


def test_first_fit_is_not_closest(spark):
    left, right = _sides(spark, [("f", 2, "K", "100"), ("f", 3, "K", "102")],
                         [("g", 2, "K", "101"), ("g", 3, "K", "100")])
    rows = R.row_match_status(R.match_rows(left, right, "a0", 1.0)).collect()
    by = {(r.side, r.row_no): r for r in rows}
    assert by[("left", 2)].matched_row_no == 2 and by[("right", 2)].matched_row_no == 2
    assert by[("left", 3)].status == R.UNRECONCILED and by[("right", 3)].status == R.UNRECONCILED


def brute_force(left, right, tol):
    used, out = set(), []
    for a in left:
        pick = next((j for j, b in enumerate(right) if j not in used and abs(a - b) <= tol), -1)
        if pick >= 0:
            used.add(pick)
        out.append(pick)
    return out


def test_first_fit_against_brute_force():
    rng = random.Random(7)
    for _ in range(300):
        left = np.array([rng.randint(0, 12) for _ in range(rng.randint(0, 15))], dtype=np.int64)
        right = np.array([rng.randint(0, 12) for _ in range(rng.randint(0, 15))], dtype=np.int64)
        tol = rng.randint(0, 3)
        assert R.first_fit_pairs(left, right, tol).tolist() == brute_force(left.tolist(), right.tolist(), tol)


def test_row_matching_on_tables_against_brute_force(spark, sf_dir):
    got = gst.reconcile_by_row(spark, sf_dir).toPandas()
    reg, ret = gst.load_ledgers(spark, sf_dir)
    left, right, _ = gst.gst_sides(reg, ret)
    lp = left.select("source_file", "row_no", "match_key", F.col("a1").cast("double").alias("amt")).toPandas()
    rp = right.select("source_file", "row_no", "match_key", F.col("a1").cast("double").alias("amt")).toPandas()
    expected = {}
    for key, lg in lp.groupby("match_key"):
        rg = rp[rp.match_key == key].sort_values(["source_file", "row_no"])
        lg = lg.sort_values(["source_file", "row_no"])
        picks = brute_force(lg.amt.round(6).tolist(), rg.amt.round(6).tolist(), 1.0 + 1e-9)
        for (f, r), p in zip(zip(lg.source_file, lg.row_no), picks):
            expected[("left", f, r)] = None if p < 0 else (rg.source_file.iloc[p], rg.row_no.iloc[p])
    for row in got[got.side == "left"].itertuples():
        exp = expected[("left", row.source_file, row.row_no)]
        act = None if row.matched_file is None else (row.matched_file, int(row.matched_row_no))
        assert act == exp
    right_matched = got[(got.side == "right") & got.matched_file.notna()]
    left_matched = got[(got.side == "left") & got.matched_file.notna()]
    assert len(right_matched) == len(left_matched)


def test_tolerance_zero_uses_exact_pairing(spark):
    left, right = _sides(spark, [("f", 2, "K", "5"), ("f", 3, "K", "5"), ("f", 4, "K", "7")],
                         [("g", 2, "K", "5"), ("g", 3, "K", "8")])
    rows = {(r.side, r.row_no): r.matched_row_no for r in R.match_rows(left, right, "a0", 0.0).collect()}
    assert rows == {("left", 2): 2, ("left", 3): None, ("left", 4): None, ("right", 2): 2, ("right", 3): None}


def test_gate_rejects_text_amounts(spark):
    df = spark.createDataFrame([("1,200",), ("x",), ("3",)], "amt string")
    gate = R.amount_gate(df, "t", ["amt"])
    assert gate.collect()[0].accepted is False
    with pytest.raises(ValueError):
        R.assert_amounts_accepted(gate)


def test_missing_columns_fail_before_running(spark):
    df = spark.createDataFrame([("a",)], "x string")
    with pytest.raises(ValueError):
        gst.gst_summary(df, df)
