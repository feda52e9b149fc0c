"""GST input-tax-credit reconciliation jobs.

The buyer's purchase register (left) is reconciled against the tax
authority's return (right) per supplier tax id and invoice number, for IGST,
CGST and SGST. Register rows without a voucher number (total or blank lines)
and return rows without a supplier id (trailing rows) are dropped first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import WHITESPACE_CLASS, strip_whitespace
from ledgerloom.operators import reconcile as R
from ledgerloom.operators.common import require_columns
from ledgerloom.plans import sqlparts as S
from ledgerloom.session import read_table
from ledgerloom.sources.sinks import job_output_dir, publish_set, read_set

TAXES = ("IGST", "CGST", "SGST")
TOLERANCE = 1.0

REGISTER_KEYS = ("gst_reg_no", "comm_inv_no")
RETURN_KEYS = ("gstin_of_supplier", "invoice_number")
REGISTER_REQUIRED = ("source_file", "row_no", "invoice_no", *REGISTER_KEYS, "igst", "cgst", "sgst")
RETURN_REQUIRED = ("source_file", "row_no", *RETURN_KEYS, "igst", "cgst", "sgst", "itc_availability")

# Replace rules for supplier names and invoice numbers, applied in order before cleaning.
DEFAULT_REPLACE_RULES = [("PVT.", "PRIVATE"), ("LTD", "LIMITED"), ("/25-26/", "/")]


def load_ledgers(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    register = read_table(spark, folder, "purchase_register")
    gst_return = read_table(spark, folder, "gst_return")
    return register, gst_return


def gst_sides(register: DataFrame, gst_return: DataFrame) -> tuple[DataFrame, DataFrame, list[R.AmountPair]]:
    """Both prepared sides with amounts a0..a2 = IGST, CGST, SGST."""
    require_columns(register, REGISTER_REQUIRED, "purchase_register")
    require_columns(gst_return, RETURN_REQUIRED, "gst_return")
    left = R.prepare_side(register.filter(F.col("invoice_no").isNotNull()), "left", REGISTER_KEYS,
                          ["igst", "cgst", "sgst"])
    right = R.prepare_side(gst_return.filter(F.col("gstin_of_supplier").isNotNull()), "right", RETURN_KEYS,
                           ["igst", "cgst", "sgst"])
    pairs = [R.AmountPair(t, t.lower(), t.lower()) for t in TAXES]
    return left, right, pairs


def gst_key_status(register: DataFrame, gst_return: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, list]:
    left, right, pairs = gst_sides(register, gst_return)
    totals = R.key_totals(left, right, len(pairs))
    status = R.pair_key_status(totals, pairs, TOLERANCE)
    return left, right, status, pairs


def gst_summary(register: DataFrame, gst_return: DataFrame) -> DataFrame:
    """One summary row per tax."""
    _, _, status, _ = gst_key_status(register, gst_return)
    return R.summarise_pairs(status, name="tax")


def gst_itc_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of the register-versus-return reconciliation for IGST, CGST and SGST.

    Publishes the row sets, the updated return and its status counts with it.
    """
    return publish_gst_reconciliation(spark, folder)["summary"]


def reconcile_by_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per invoice key: IGST totals of both sides, their difference and the verdict."""
    register, gst_return = load_ledgers(spark, folder)
    left, right, pairs = gst_sides(register, gst_return)
    totals = R.key_totals(left, right, len(pairs))
    status = R.pair_key_status(totals, pairs, TOLERANCE).filter(F.col("pair") == "IGST")
    return status.select(
        "match_key",
        F.col("left_total").cast("double").alias("left_total"),
        F.col("right_total").cast("double").alias("right_total"),
        F.col("difference").cast("double").alias("difference"),
        "status",
        F.col("left_rows").cast("bigint").alias("left_rows"),
        F.col("right_rows").cast("bigint").alias("right_rows"),
    )


def reconcile_annotate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept register and return row with its key's IGST totals and status."""
    register, gst_return = load_ledgers(spark, folder)
    left, right, pairs = gst_sides(register, gst_return)
    pairs = pairs[:1]
    totals = R.key_totals(left.drop("a1", "a2"), right.drop("a1", "a2"), 1)
    status = R.pair_key_status(totals, pairs, TOLERANCE)
    rows = R.annotate_rows(left.drop("a1", "a2"), right.drop("a1", "a2"), status, pairs)
    return rows.drop("pair")


def reconcile_by_row(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return rows paired one-to-one per key by CGST, first fit in source order."""
    register, gst_return = load_ledgers(spark, folder)
    left, right, _ = gst_sides(register, gst_return)
    matches = R.match_rows(left.select("side", "source_file", "row_no", "match_key", F.col("a1").alias("amt")),
                           right.select("side", "source_file", "row_no", "match_key", F.col("a1").alias("amt")),
                           amount="amt", tolerance=TOLERANCE)
    return R.row_match_status(matches)


def itc_accepted(gst_return: DataFrame, status: DataFrame) -> DataFrame:
    """The return's ITC availability rewritten to ACCEPT where the other tax head reconciles.

    ``status`` tells for each tax and key whether it reconciles (see ``gst_key_status``).
    """
    ok = F.col("status") == R.RECONCILED
    key_ok = status.groupBy("match_key").agg(F.bool_or(ok & (F.col("pair") == "IGST")).alias("igst_ok"),
                                             F.bool_or(ok & (F.col("pair") == "CGST")).alias("cgst_ok"))
    rows = gst_return.filter(F.col("gstin_of_supplier").isNotNull()).select(
        "source_file", "row_no", R.match_key(RETURN_KEYS).alias("match_key"),
        "igst", "cgst", F.col("itc_availability").alias("old_value"))
    joined = rows.join(key_ok, "match_key", "left")
    def zero_or_null(c: str):
        return F.col(c).isNull() | (F.col(c) == 0)

    accept = ((zero_or_null("igst") & F.coalesce(F.col("cgst_ok"), F.lit(False)))
              | (zero_or_null("cgst") & F.coalesce(F.col("igst_ok"), F.lit(False)))
              | (F.lower(strip_whitespace(F.col("old_value"), WHITESPACE_CLASS)) == "accept"))
    return joined.select(
        "source_file", "row_no", "old_value",
        F.when(accept, F.lit("ACCEPT")).otherwise(F.col("old_value")).alias("itc_availability"),
    )


def itc_acceptance(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows with their old and updated ITC availability."""
    register, gst_return = load_ledgers(spark, folder)
    return itc_accepted(gst_return, gst_key_status(register, gst_return)[2])


def itc_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per ITC availability value after acceptance (exact text, NULL not counted)."""
    return status_counts(itc_acceptance(spark, folder))


def status_counts(accepted: DataFrame) -> DataFrame:
    return (accepted.filter(F.col("itc_availability").isNotNull())
            .groupBy("itc_availability").agg(F.count(F.lit(1)).alias("rows")))


def amount_column_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric gate for every amount column of both ledgers."""
    register, gst_return = load_ledgers(spark, folder)
    return R.amount_gate(register, "purchase_register", ["taxable_value", "igst", "cgst", "sgst"]).unionByName(
        R.amount_gate(gst_return, "gst_return", ["taxable_value", "igst", "cgst", "sgst", "cess"]))


def build_match_key(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned composite key for every register row, with the default replace rules."""
    register = read_table(spark, folder, "purchase_register")
    return register.select("source_file", "row_no",
                           R.match_key(REGISTER_KEYS, DEFAULT_REPLACE_RULES).alias("match_key"))


#: How published row sets are laid out in folders.
ROW_SET_FOLDERS = {"row_sets": ["pair", "side", "status"]}
LEDGER_PAIRS = [("taxable_value", "taxable_value"), ("igst", "igst"), ("cgst", "cgst"), ("sgst", "sgst")]


def reconcile_ledgers_frames(register: DataFrame, gst_return: DataFrame, method: str = "sum",
                             tolerance: float = TOLERANCE, check_gate: bool = True):
    """Generic multi-pair reconciliation of the two ledgers; returns (summary, row sets)."""
    pairs = [R.AmountPair(f"{lc} vs {rc}", lc, rc) for lc, rc in LEDGER_PAIRS]
    if check_gate:
        gates = R.amount_gate(register, "purchase_register", [p.left_column for p in pairs]).unionByName(
            R.amount_gate(gst_return, "gst_return", [p.right_column for p in pairs]))
        R.assert_amounts_accepted(gates)
    left = R.prepare_side(register, "left", REGISTER_KEYS, [p.left_column for p in pairs])
    right = R.prepare_side(gst_return, "right", RETURN_KEYS, [p.right_column for p in pairs])
    if method == "sum":
        totals = R.key_totals(left, right, len(pairs))
        status = R.pair_key_status(totals, pairs, tolerance).checkpoint()
        return R.summarise_pairs(status, "pair"), R.annotate_rows(left, right, status, pairs)
    if method == "row":
        summaries, rows = None, None
        for i, p in enumerate(pairs):
            m = R.match_rows(left.select("side", "source_file", "row_no", "match_key", f"a{i}"),
                             right.select("side", "source_file", "row_no", "match_key", f"a{i}"),
                             amount=f"a{i}", tolerance=tolerance).withColumn("pair", F.lit(p.label))
            summ = R.summarise_row_matches(m, "pair")
            rs = R.row_match_status(m).withColumn("pair", F.lit(p.label))
            summaries = summ if summaries is None else summaries.unionByName(summ)
            rows = rs if rows is None else rows.unionByName(rs)
        return summaries, rows
    raise ValueError(f"unknown method {method!r}")


def reconcile_ledgers(spark: SparkSession, folder: str) -> DataFrame:
    """Summary per amount pair of the generic two-ledger reconciliation (method sum).

    Publishes every source row with its pair, side and status with it.
    """
    summary, rows = reconcile_ledgers_frames(*load_ledgers(spark, folder))
    target = job_output_dir(spark, "ledger_reconciliation", folder)
    publish_set(spark, {"summary": summary, "row_sets": rows}, target, ROW_SET_FOLDERS)
    return read_set(spark, target)["summary"]


def write_gst_reconciliation(register: DataFrame, gst_return: DataFrame, target: str) -> None:
    """Publish the summary, the row sets (partitioned by pair, side, status), the updated return and its
    status counts under ``target``, as one set. Totals by key are worked out once for all of them."""
    left, right, status, pairs = gst_key_status(register, gst_return)
    status = status.checkpoint()
    rows = R.annotate_rows(left, right, status, pairs).select(
        "pair", "side", "status", "source_file", "row_no", "match_key", "amount")
    publish_set(rows.sparkSession, {"summary": R.summarise_pairs(status, name="tax"), "row_sets": rows,
                                    "updated_return": itc_accepted(gst_return, status)}, target, ROW_SET_FOLDERS,
                lambda written: {"status_counts": status_counts(written["updated_return"])})


def publish_gst_reconciliation(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Write the reconciliation to the shared output folder and read it back."""
    target = job_output_dir(spark, "gst_reconciliation", folder)
    write_gst_reconciliation(*load_ledgers(spark, folder), target)
    return read_set(spark, target)


def write_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept source row per tax, as published with its side and status."""
    return publish_gst_reconciliation(spark, folder)["row_sets"].select(
        "pair", "side", "status", "source_file", F.col("row_no").cast("bigint"), "match_key", F.col("amount").cast("double"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.
# ---------------------------------------------------------------------------

_GST_SIDES = f"""
l AS (
  SELECT source_file, row_no, {S.clean('gst_reg_no')} || '-' || {S.clean('comm_inv_no')} AS k,
         {S.plain_or_zero('igst')} AS igst, {S.plain_or_zero('cgst')} AS cgst, {S.plain_or_zero('sgst')} AS sgst
  FROM purchase_register WHERE invoice_no IS NOT NULL),
r AS (
  SELECT source_file, row_no, {S.clean('gstin_of_supplier')} || '-' || {S.clean('invoice_number')} AS k,
         {S.num_or_zero('igst')} AS igst, {S.num_or_zero('cgst')} AS cgst, {S.num_or_zero('sgst')} AS sgst
  FROM gst_return WHERE gstin_of_supplier IS NOT NULL),
lt AS (SELECT k, count(*) AS n, sum(igst) AS igst, sum(cgst) AS cgst, sum(sgst) AS sgst FROM l GROUP BY k),
rt AS (SELECT k, count(*) AS n, sum(igst) AS igst, sum(cgst) AS cgst, sum(sgst) AS sgst FROM r GROUP BY k),
kt AS (
  SELECT coalesce(lt.k, rt.k) AS k, coalesce(lt.n, 0) AS ln, coalesce(rt.n, 0) AS rn,
         coalesce(lt.igst, 0) AS li, coalesce(rt.igst, 0) AS ri,
         coalesce(lt.cgst, 0) AS lc, coalesce(rt.cgst, 0) AS rc,
         coalesce(lt.sgst, 0) AS ls, coalesce(rt.sgst, 0) AS rs
  FROM lt FULL OUTER JOIN rt ON lt.k = rt.k)"""

GST_SUMMARY_SQL = f"""
WITH {_GST_SIDES},
long AS (
  SELECT 'IGST' AS tax, k, ln, rn, li AS lv, ri AS rv FROM kt
  UNION ALL SELECT 'CGST', k, ln, rn, lc, rc FROM kt
  UNION ALL SELECT 'SGST', k, ln, rn, ls, rs FROM kt),
st AS (SELECT *, abs(lv - rv) <= 1 AS ok FROM long)
SELECT tax, CAST(sum(lv) AS DOUBLE) AS left_total, CAST(sum(rv) AS DOUBLE) AS right_total,
       CAST(sum(lv) - sum(rv) AS DOUBLE) AS difference,
       CAST(coalesce(sum(lv) FILTER (WHERE ok), 0) AS DOUBLE) AS reconciled_left,
       CAST(coalesce(sum(lv) FILTER (WHERE NOT ok), 0) AS DOUBLE) AS unreconciled_left,
       CAST(coalesce(sum(rv) FILTER (WHERE ok), 0) AS DOUBLE) AS reconciled_right,
       CAST(-coalesce(sum(rv) FILTER (WHERE NOT ok), 0) AS DOUBLE) AS unreconciled_right,
       CAST(coalesce(sum(ln) FILTER (WHERE ok), 0) AS BIGINT) AS left_rows_reconciled,
       CAST(coalesce(sum(ln) FILTER (WHERE NOT ok), 0) AS BIGINT) AS left_rows_unreconciled,
       CAST(coalesce(sum(rn) FILTER (WHERE ok), 0) AS BIGINT) AS right_rows_reconciled,
       CAST(coalesce(sum(rn) FILTER (WHERE NOT ok), 0) AS BIGINT) AS right_rows_unreconciled
FROM st GROUP BY tax
"""

RECONCILE_BY_SUM_SQL = f"""
WITH {_GST_SIDES}
SELECT k AS match_key, CAST(li AS DOUBLE) AS left_total, CAST(ri AS DOUBLE) AS right_total,
       CAST(li - ri AS DOUBLE) AS difference,
       CASE WHEN abs(li - ri) <= 1 THEN 'MAPPED (Matching)' ELSE 'UNRECONCILED' END AS status,
       CAST(ln AS BIGINT) AS left_rows, CAST(rn AS BIGINT) AS right_rows
FROM kt
"""

ANNOTATED_IGST_ROWS_SQL = f"""
WITH {_GST_SIDES},
rows AS (SELECT 'left' AS side, source_file, row_no, k, igst FROM l
         UNION ALL SELECT 'right', source_file, row_no, k, igst FROM r)
SELECT side, source_file, row_no, rows.k AS match_key, CAST(igst AS DOUBLE) AS amount,
       CAST(li AS DOUBLE) AS left_total, CAST(ri AS DOUBLE) AS right_total, CAST(li - ri AS DOUBLE) AS difference,
       CASE WHEN abs(li - ri) <= 1 THEN 'MAPPED (Matching)' ELSE 'UNRECONCILED' END AS status
FROM rows JOIN kt ON rows.k = kt.k
"""

WRITTEN_ROW_SETS_SQL = f"""
WITH {_GST_SIDES},
rows AS (SELECT 'left' AS side, source_file, row_no, k, igst, cgst, sgst FROM l
         UNION ALL SELECT 'right', source_file, row_no, k, igst, cgst, sgst FROM r),
j AS (SELECT rows.*, li, ri, lc, rc, ls, rs FROM rows JOIN kt ON rows.k = kt.k)
SELECT 'IGST' AS pair, side, CASE WHEN abs(li - ri) <= 1 THEN 'MAPPED (Matching)' ELSE 'UNRECONCILED' END AS status,
       source_file, row_no, k AS match_key, CAST(igst AS DOUBLE) AS amount FROM j
UNION ALL
SELECT 'CGST', side, CASE WHEN abs(lc - rc) <= 1 THEN 'MAPPED (Matching)' ELSE 'UNRECONCILED' END,
       source_file, row_no, k, CAST(cgst AS DOUBLE) FROM j
UNION ALL
SELECT 'SGST', side, CASE WHEN abs(ls - rs) <= 1 THEN 'MAPPED (Matching)' ELSE 'UNRECONCILED' END,
       source_file, row_no, k, CAST(sgst AS DOUBLE) FROM j
"""

_ITC = f"""
WITH {_GST_SIDES},
acc AS (
  SELECT g.source_file, g.row_no, g.itc_availability AS old_value,
         CASE WHEN ((g.igst IS NULL OR g.igst = 0) AND coalesce(abs(kt.lc - kt.rc) <= 1, false))
                OR ((g.cgst IS NULL OR g.cgst = 0) AND coalesce(abs(kt.li - kt.ri) <= 1, false))
                OR lower(regexp_replace(g.itc_availability, '^[{S.WS}]+|[{S.WS}]+$', '', 'g')) = 'accept'
              THEN 'ACCEPT' ELSE g.itc_availability END AS itc_availability
  FROM gst_return g
  LEFT JOIN kt ON kt.k = {S.clean('g.gstin_of_supplier')} || '-' || {S.clean('g.invoice_number')}
  WHERE g.gstin_of_supplier IS NOT NULL)"""

ITC_ACCEPTANCE_SQL = _ITC + "\nSELECT source_file, row_no, old_value, itc_availability FROM acc\n"

ITC_STATUS_COUNTS_SQL = _ITC + """
SELECT itc_availability, count(*) AS rows FROM acc WHERE itc_availability IS NOT NULL GROUP BY 1
"""

_GATE_ROW = """SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS present,
  count(*) FILTER (WHERE {plain}) AS numeric, count(*) - count(*) FILTER (WHERE {plain}) AS zeroed FROM {t}"""


def _gate(table: str, column: str, text: bool) -> str:
    plain = (f"regexp_full_match(trim({column}, {S.TRIM_CHARS}), {S.PLAIN_RE})" if text
             else f"{column} IS NOT NULL")
    return _GATE_ROW.format(t=table, c=column, plain=plain)


AMOUNT_GATE_SQL = "SELECT *, (present = 0 OR numeric >= 0.95 * present) AS accepted FROM (\n" + "\nUNION ALL\n".join(
    [_gate("purchase_register", c, True) for c in ("taxable_value", "igst", "cgst", "sgst")]
    + [_gate("gst_return", c, False) for c in ("taxable_value", "igst", "cgst", "sgst", "cess")]) + "\n)"


def _rules_sql(expr: str) -> str:
    out = f"CAST({expr} AS VARCHAR)"
    for pattern, repl in DEFAULT_REPLACE_RULES:
        escaped = "".join("\\" + ch if ch in ".^$*+?()[]{}|\\/" else ch for ch in pattern)
        out = f"regexp_replace({out}, '(?i){escaped}', '{repl}', 'g')"
    return out


MATCH_KEY_WITH_RULES_SQL = f"""
SELECT source_file, row_no,
       {S.clean(_rules_sql('gst_reg_no'))} || '-' || {S.clean(_rules_sql('comm_inv_no'))} AS match_key
FROM purchase_register
"""

_LEDGER_SIDES = f"""
l AS (SELECT {S.clean('gst_reg_no')} || '-' || {S.clean('comm_inv_no')} AS k,
             {S.plain_or_zero('taxable_value')} AS a0, {S.plain_or_zero('igst')} AS a1,
             {S.plain_or_zero('cgst')} AS a2, {S.plain_or_zero('sgst')} AS a3 FROM purchase_register),
r AS (SELECT {S.clean('gstin_of_supplier')} || '-' || {S.clean('invoice_number')} AS k,
             {S.num_or_zero('taxable_value')} AS a0, {S.num_or_zero('igst')} AS a1,
             {S.num_or_zero('cgst')} AS a2, {S.num_or_zero('sgst')} AS a3 FROM gst_return),
lt AS (SELECT k, count(*) AS n, sum(a0) a0, sum(a1) a1, sum(a2) a2, sum(a3) a3 FROM l GROUP BY k),
rt AS (SELECT k, count(*) AS n, sum(a0) a0, sum(a1) a1, sum(a2) a2, sum(a3) a3 FROM r GROUP BY k),
kt AS (SELECT coalesce(lt.n, 0) ln, coalesce(rt.n, 0) rn,
              coalesce(lt.a0, 0) l0, coalesce(rt.a0, 0) r0, coalesce(lt.a1, 0) l1, coalesce(rt.a1, 0) r1,
              coalesce(lt.a2, 0) l2, coalesce(rt.a2, 0) r2, coalesce(lt.a3, 0) l3, coalesce(rt.a3, 0) r3
       FROM lt FULL OUTER JOIN rt ON lt.k = rt.k),
long AS (SELECT 'taxable_value vs taxable_value' AS pair, ln, rn, l0 lv, r0 rv FROM kt
         UNION ALL SELECT 'igst vs igst', ln, rn, l1, r1 FROM kt
         UNION ALL SELECT 'cgst vs cgst', ln, rn, l2, r2 FROM kt
         UNION ALL SELECT 'sgst vs sgst', ln, rn, l3, r3 FROM kt),
st AS (SELECT *, abs(lv - rv) <= 1 AS ok FROM long)"""

RECONCILE_LEDGERS_SQL = f"""
WITH {_LEDGER_SIDES}
SELECT pair, CAST(sum(lv) AS DOUBLE) AS left_total, CAST(sum(rv) AS DOUBLE) AS right_total,
       CAST(sum(lv) - sum(rv) AS DOUBLE) AS difference,
       CAST(coalesce(sum(lv) FILTER (WHERE ok), 0) AS DOUBLE) AS reconciled_left,
       CAST(coalesce(sum(lv) FILTER (WHERE NOT ok), 0) AS DOUBLE) AS unreconciled_left,
       CAST(coalesce(sum(rv) FILTER (WHERE ok), 0) AS DOUBLE) AS reconciled_right,
       CAST(-coalesce(sum(rv) FILTER (WHERE NOT ok), 0) AS DOUBLE) AS unreconciled_right,
       CAST(coalesce(sum(ln) FILTER (WHERE ok), 0) AS BIGINT) AS left_rows_reconciled,
       CAST(coalesce(sum(ln) FILTER (WHERE NOT ok), 0) AS BIGINT) AS left_rows_unreconciled,
       CAST(coalesce(sum(rn) FILTER (WHERE ok), 0) AS BIGINT) AS right_rows_reconciled,
       CAST(coalesce(sum(rn) FILTER (WHERE NOT ok), 0) AS BIGINT) AS right_rows_unreconciled
FROM st GROUP BY pair
"""
