"""Ledger reconciliation: match keys, numeric gates, sum and row matching.

Two ledgers (left and right) are compared per cleaned composite key. For each
amount pair the per-key sums of both sides are compared within a tolerance;
every source row then carries its key's verdict. All amount pairs share one
grouping shuffle, and the summary is computed from the per-key totals rather
than from the rows, so it costs no second pass over the data.

Money is summed as ``DECIMAL(38,6)`` so that totals - and therefore verdicts
at the tolerance boundary - do not depend on partition order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ledgerloom.functions.numbers import is_plain_number, plain_number_or_zero
from ledgerloom.functions.text import clean_key, literal_replace
from ledgerloom.operators.common import require_columns
from ledgerloom.operators.ordering import forward_fill

RECONCILED = "MAPPED (Matching)"
UNRECONCILED = "UNRECONCILED"
MONEY = "decimal(38,6)"
SOURCE_ORDER = ("source_file", "row_no")


@dataclass(frozen=True)
class AmountPair:
    """One amount comparison: a label and the column on each side."""

    label: str
    left_column: str
    right_column: str


def apply_replace_rules(c: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply literal, case-insensitive replacements in order; blank patterns are skipped."""
    for pattern, replacement in rules or ():
        if pattern is None or str(pattern).strip() == "":
            continue
        c = literal_replace(c, str(pattern), "" if replacement is None else str(replacement),
                            case_sensitive=False)
    return c


def match_key(columns: Sequence[str], rules: Sequence[tuple[str, str]] = ()) -> Column:
    """The cleaned composite key: rules, then ASCII letters and digits upper-cased, joined by '-'."""
    parts = []
    for name in columns:
        c = F.col(name).cast("string")
        if rules:
            c = F.when(c.isNotNull(), apply_replace_rules(c, rules))
        parts.append(clean_key(c))
    return F.concat_ws("-", *parts)


def amount_gate(df: DataFrame, table_name: str, columns: Sequence[str],
                threshold: float = 0.95) -> DataFrame:
    """Per amount column: present values, plain numbers, values counted as 0, and the verdict.

    One aggregation pass over the table covers every column.
    """
    require_columns(df, columns, table_name)
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(F.col(c)).alias(f"p{i}"), F.count_if(is_plain_number(c)).alias(f"n{i}")]
    totals = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    stacked = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"p{i}").alias("present"),
                 F.col(f"n{i}").alias("numeric"))
        for i, c in enumerate(columns)
    ])
    out = totals.select("rows", F.inline(stacked))
    return out.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("present").cast("bigint").alias("present"),
        F.col("numeric").cast("bigint").alias("numeric"),
        (F.col("rows") - F.col("numeric")).cast("bigint").alias("zeroed"),
        ((F.col("present") == 0) | (F.col("numeric") >= F.lit(threshold) * F.col("present"))).alias("accepted"),
    )


def assert_amounts_accepted(gates: DataFrame) -> None:
    """Refuse amount columns that fail the numeric gate (a schema-sized collect)."""
    rejected = [f"{r.table_name}.{r.column_name}" for r in gates.filter(~F.col("accepted")).collect()]
    if rejected:
        raise ValueError("amount columns are not numeric enough to reconcile: " + ", ".join(rejected))


def prepare_side(df: DataFrame, side: str, key_columns: Sequence[str], amount_columns: Sequence[str],
                 rules: Sequence[tuple[str, str]] = (), order: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """Rows of one ledger with side tag, source position, match key and decimal amounts."""
    require_columns(df, list(key_columns) + list(amount_columns) + list(order), side)
    return df.select(
        F.lit(side).alias("side"),
        F.col(order[0]).cast("string").alias("source_file"),
        F.col(order[1]).cast("bigint").alias("row_no"),
        match_key(key_columns, rules).alias("match_key"),
        *[plain_number_or_zero(c, MONEY).alias(f"a{i}") for i, c in enumerate(amount_columns)],
    )


def key_totals(left: DataFrame, right: DataFrame, n_pairs: int) -> DataFrame:
    """Per match key: both sides' sums for every pair and both row counts (one shuffle).

    ``left`` and ``right`` come from :func:`prepare_side`; ``a<i>`` holds the
    i-th pair's amount on each side.
    """
    rows = left.unionByName(right)
    is_left = F.col("side") == "left"
    aggs = [F.count_if(is_left).alias("left_rows"), F.count_if(~is_left).alias("right_rows")]
    for i in range(n_pairs):
        aggs.append(F.coalesce(F.sum(F.when(is_left, F.col(f"a{i}"))), F.lit(0).cast(MONEY)).alias(f"l{i}"))
        aggs.append(F.coalesce(F.sum(F.when(~is_left, F.col(f"a{i}"))), F.lit(0).cast(MONEY)).alias(f"r{i}"))
    return rows.groupBy("match_key").agg(*aggs)


def _status(diff: Column, tolerance: float) -> Column:
    return F.when(F.abs(diff) <= F.lit(tolerance), F.lit(RECONCILED)).otherwise(F.lit(UNRECONCILED))


def pair_key_status(totals: DataFrame, pairs: Sequence[AmountPair], tolerance: float) -> DataFrame:
    """Long form of the key totals: one row per pair and key with difference and status."""
    items = F.array(*[
        F.struct(F.lit(p.label).alias("pair"), F.col(f"l{i}").alias("left_total"),
                 F.col(f"r{i}").alias("right_total"))
        for i, p in enumerate(pairs)
    ])
    long = totals.select("match_key", "left_rows", "right_rows", F.inline(items))
    diff = F.col("left_total") - F.col("right_total")
    return long.withColumn("difference", diff).withColumn("status", _status(diff, tolerance))


def summarise_pairs(status: DataFrame, name: str = "pair") -> DataFrame:
    """The reconciliation summary per pair, from per-key totals.

    The unreconciled right amount is reported negated, as finance teams read
    it as the amount still owed by the right ledger.
    """
    ok = F.col("status") == RECONCILED
    zero = F.lit(0).cast(MONEY)

    def money(c: Column) -> Column:
        return F.coalesce(F.sum(c), zero)

    agg = status.groupBy("pair").agg(
        money(F.col("left_total")).alias("left_total"),
        money(F.col("right_total")).alias("right_total"),
        money(F.when(ok, F.col("left_total"))).alias("reconciled_left"),
        money(F.when(~ok, F.col("left_total"))).alias("unreconciled_left"),
        money(F.when(ok, F.col("right_total"))).alias("reconciled_right"),
        money(F.when(~ok, F.col("right_total"))).alias("unreconciled_right"),
        F.coalesce(F.sum(F.when(ok, F.col("left_rows"))), F.lit(0)).alias("left_rows_reconciled"),
        F.coalesce(F.sum(F.when(~ok, F.col("left_rows"))), F.lit(0)).alias("left_rows_unreconciled"),
        F.coalesce(F.sum(F.when(ok, F.col("right_rows"))), F.lit(0)).alias("right_rows_reconciled"),
        F.coalesce(F.sum(F.when(~ok, F.col("right_rows"))), F.lit(0)).alias("right_rows_unreconciled"),
    )
    def dbl(c: Column) -> Column:
        return c.cast("double")

    return agg.select(
        F.col("pair").alias(name),
        dbl(F.col("left_total")).alias("left_total"),
        dbl(F.col("right_total")).alias("right_total"),
        dbl(F.col("left_total") - F.col("right_total")).alias("difference"),
        dbl(F.col("reconciled_left")).alias("reconciled_left"),
        dbl(F.col("unreconciled_left")).alias("unreconciled_left"),
        dbl(F.col("reconciled_right")).alias("reconciled_right"),
        dbl(-F.col("unreconciled_right")).alias("unreconciled_right"),
        *[F.col(c).cast("bigint").alias(c) for c in (
            "left_rows_reconciled", "left_rows_unreconciled",
            "right_rows_reconciled", "right_rows_unreconciled")],
    )


def annotate_rows(left: DataFrame, right: DataFrame, status: DataFrame,
                  pairs: Sequence[AmountPair]) -> DataFrame:
    """Every source row of both sides, once per pair, with its key's totals and status.

    The rows are joined back to the per-key table; a hot key on the row side is
    split by adaptive skew-join handling because the key side is unique.
    """
    rows = left.unionByName(right)
    amount = F.element_at(
        F.array(*[F.col(f"a{i}") for i in range(len(pairs))]),
        F.array_position(F.array(*[F.lit(p.label) for p in pairs]), F.col("pair")).cast("int"),
    )
    labels = F.explode(F.array(*[F.lit(p.label) for p in pairs])).alias("pair")
    long_rows = rows.select("side", "source_file", "row_no", "match_key",
                            *[f"a{i}" for i in range(len(pairs))], labels)
    joined = long_rows.join(status.drop("left_rows", "right_rows"), ["pair", "match_key"], "inner")
    return joined.select(
        "pair", "side", "source_file", "row_no", "match_key",
        amount.cast("double").alias("amount"),
        F.col("left_total").cast("double").alias("left_total"),
        F.col("right_total").cast("double").alias("right_total"),
        F.col("difference").cast("double").alias("difference"),
        "status",
    )


# --------------------------------------------------------------------------
# Row-by-row matching
# --------------------------------------------------------------------------

MATCH_SCHEMA = T.StructType([
    T.StructField("side", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("match_key", T.StringType()),
    T.StructField("piece", T.LongType()),
    T.StructField("units", T.LongType()),
    T.StructField("matched_file", T.StringType()),
    T.StructField("matched_row_no", T.LongType()),
])


def first_fit_pairs(left_units: np.ndarray, right_units: np.ndarray, tolerance_units: int) -> np.ndarray:
    """Greedy first-fit matching of one key's rows.

    Left rows are taken in order; each takes the earliest unused right row (in
    right order) whose amount is within the tolerance - the first fit, not the
    closest. Returns, per left row, the index of its right partner or -1.
    Right rows sit in a segment tree over amount order that holds the smallest
    unused right position per range, so each left row costs O(log n).
    """
    n_left, n_right = len(left_units), len(right_units)
    result = np.full(n_left, -1, dtype=np.int64)
    if n_left == 0 or n_right == 0:
        return result
    order = np.argsort(right_units, kind="stable")
    sorted_units = right_units[order]
    leaf_of = np.empty(n_right, dtype=np.int64)
    leaf_of[order] = np.arange(n_right)
    size = 1
    while size < n_right:
        size *= 2
    inf = n_right
    tree = [inf] * (2 * size)
    for pos, idx in enumerate(order.tolist()):
        tree[size + pos] = idx
    for i in range(size - 1, 0, -1):
        tree[i] = min(tree[2 * i], tree[2 * i + 1])
    lows = np.searchsorted(sorted_units, left_units - tolerance_units, side="left").tolist()
    highs = np.searchsorted(sorted_units, left_units + tolerance_units, side="right").tolist()
    leaf_list = leaf_of.tolist()
    for li in range(n_left):
        lo, hi = lows[li] + size, highs[li] + size
        best = inf
        while lo < hi:
            if lo & 1:
                best = min(best, tree[lo])
                lo += 1
            if hi & 1:
                hi -= 1
                best = min(best, tree[hi])
            lo //= 2
            hi //= 2
        if best == inf:
            continue
        result[li] = best
        node = size + leaf_list[best]
        tree[node] = inf
        node //= 2
        while node:
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
            node //= 2
    return result


def _match_bucket(rows: pd.DataFrame, tolerance_units: int) -> pd.DataFrame:
    """Match every piece of a key found in one bucket of rows (both sides, tagged by ``side``)."""
    rows = rows.sort_values(["match_key", "piece", "side", "source_file", "row_no"], kind="stable").reset_index(drop=True)
    n = len(rows)
    matched_file = np.full(n, None, dtype=object)
    matched_row = np.full(n, -1, dtype=np.int64)
    keys = rows["match_key"].to_numpy()
    is_left = (rows["side"] == "left").to_numpy()
    units = rows["units"].to_numpy(np.int64)
    files = rows["source_file"].to_numpy()
    row_nos = rows["row_no"].to_numpy(np.int64)
    pieces = rows["piece"].to_numpy(np.int64)
    bounds = np.flatnonzero((keys[1:] != keys[:-1]) | (pieces[1:] != pieces[:-1])) + 1 if n else np.array([], dtype=np.int64)
    starts = np.concatenate([[0], bounds]) if n else np.array([], dtype=np.int64)
    ends = np.concatenate([bounds, [n]]) if n else np.array([], dtype=np.int64)
    for a, b in zip(starts.tolist(), ends.tolist()):
        # rows of a key are sorted left first, then right
        split = a + int(is_left[a:b].sum())
        if split == a or split == b:
            continue
        partner = first_fit_pairs(units[a:split], units[split:b], tolerance_units)
        hit = np.flatnonzero(partner >= 0)
        if hit.size == 0:
            continue
        li = a + hit
        ri = split + partner[hit]
        matched_file[li] = files[ri]
        matched_row[li] = row_nos[ri]
        matched_file[ri] = files[li]
        matched_row[ri] = row_nos[li]
    out = rows[["side", "source_file", "row_no", "match_key", "piece", "units"]].copy()
    out["matched_file"] = matched_file
    out["matched_row_no"] = pd.array(np.where(matched_row >= 0, matched_row, 0), dtype="Int64")
    out.loc[matched_row < 0, "matched_row_no"] = pd.NA
    return out


UNIT_SCALE = 1_000_000
#: Keys with more rows or larger amounts than this are cut into pieces before they are matched.
WHOLE_KEY_ROWS, WHOLE_KEY_AMOUNT = 20_000, 1_000_000_000_000


def cut_keys(rows: DataFrame, tolerance: float) -> DataFrame:
    """Add ``piece`` to rows with ``match_key`` and ``amount``: rows of different pieces are never within ``tolerance``.

    Amounts are sorted into steps as wide as the tolerance. Where a step of a key is empty, the amounts
    on either side of it lie too far apart to match, so a new piece begins. ``piece`` is its first step.
    """
    step = F.floor(F.col("amount") / F.lit(tolerance).cast(MONEY)).cast("bigint")
    rows = rows.withColumn("step", step)
    steps = rows.select("match_key", "step").distinct()
    before = steps.select("match_key", (F.col("step") + 1).alias("step"), F.lit(True).alias("joined"))
    steps = steps.join(before, ["match_key", "step"], "left").withColumn("start", F.when(F.col("joined").isNull(), F.col("step")))
    pieces = forward_fill(steps, "start", F.col("start").isNull(), ["match_key", "step"], out="piece", within_part=True)
    return rows.join(pieces.select("match_key", "step", "piece"), ["match_key", "step"]).drop("step")


def match_rows(left: DataFrame, right: DataFrame, amount: str = "a0", tolerance: float = 1.0) -> DataFrame:
    """One-to-one first-fit matching of rows within each key, by one amount.

    ``left`` and ``right`` come from :func:`prepare_side`. Amounts are compared
    as exact integer micro-units. At tolerance 0 the greedy rule reduces to
    pairing the n-th left row with the n-th right row of the same amount, which
    is a plain equi-join; otherwise keys are hashed into buckets and every
    key of a bucket is matched by :func:`first_fit_pairs` on the executors.
    Very large keys are first cut into independent pieces (see :func:`cut_keys`),
    which go to different tasks.
    """
    def units(df: DataFrame) -> DataFrame:
        return df.select("side", "source_file", "row_no", "match_key",
                         (F.col(amount).cast(MONEY) * F.lit(UNIT_SCALE)).cast("decimal(38,0)").alias("units"))

    lu, ru = units(left), units(right)
    if tolerance == 0:
        w = Window.partitionBy("match_key", "units").orderBy("source_file", "row_no")
        ln = lu.withColumn("n", F.row_number().over(w))
        rn = ru.withColumn("n", F.row_number().over(w))
        pairs = ln.alias("l").join(rn.alias("r"), ["match_key", "units", "n"], "inner").select(
            F.col("l.source_file").alias("lf"), F.col("l.row_no").alias("lr"),
            F.col("r.source_file").alias("rf"), F.col("r.row_no").alias("rr"))
        left_out = lu.join(pairs, (lu.source_file == pairs.lf) & (lu.row_no == pairs.lr), "left").select(
            *[lu[c] for c in lu.columns], F.col("rf").alias("matched_file"), F.col("rr").alias("matched_row_no"))
        right_out = ru.join(pairs, (ru.source_file == pairs.rf) & (ru.row_no == pairs.rr), "left").select(
            *[ru[c] for c in ru.columns], F.col("lf").alias("matched_file"), F.col("lr").alias("matched_row_no"))
        return left_out.unionByName(right_out)
    tol_units = int(round(tolerance * UNIT_SCALE))
    rows = lu.unionByName(ru).withColumn("amount", (F.col("units") / F.lit(UNIT_SCALE)).cast(MONEY))
    large = rows.groupBy("match_key").agg(F.count("*").alias("n"), F.max(F.abs("amount")).alias("most")).where(
        (F.col("n") > WHOLE_KEY_ROWS) | (F.col("most") >= WHOLE_KEY_AMOUNT)).select("match_key").checkpoint()
    whole = rows.withColumn("piece", F.lit(0).cast("bigint"))
    if not large.isEmpty():
        whole = whole.join(large, "match_key", "left_anti").unionByName(
            cut_keys(rows.join(large, "match_key", "left_semi"), tolerance))
    # Units count from the start of the piece, so that they stay small. Rows are hashed into buckets so that
    # each Python call matches many keys at once; all rows of one piece share a bucket.
    start = F.col("piece").cast("decimal(38,0)") * F.lit(tol_units)
    n_buckets = max(int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1) * 4
    whole = whole.select("side", "source_file", "row_no", "match_key", "piece", (F.col("units") - start).cast("bigint").alias("units"),
                         F.pmod(F.xxhash64("match_key", "piece"), F.lit(n_buckets)).alias("_bucket"))
    matched = whole.groupBy("_bucket").applyInPandas(
        lambda pdf: _match_bucket(pdf.drop(columns=["_bucket"]), tol_units), MATCH_SCHEMA)
    return matched.withColumn("units", (F.col("units") + start).cast("decimal(38,0)")).drop("piece")


def row_match_status(matches: DataFrame) -> DataFrame:
    """Matched rows are reconciled; the amount is returned in currency units."""
    return matches.select(
        "side", "source_file", "row_no", "match_key",
        (F.col("units") / F.lit(UNIT_SCALE)).cast("double").alias("amount"),
        F.when(F.col("matched_row_no").isNotNull(), F.lit(RECONCILED)).otherwise(F.lit(UNRECONCILED))
        .alias("status"),
        "matched_file", "matched_row_no",
    )


def summarise_row_matches(matches: DataFrame, label_col: str = "pair") -> DataFrame:
    """Summary of a row-matching run, in the same shape as :func:`summarise_pairs`."""
    ok = F.col("status") == RECONCILED
    is_left = F.col("side") == "left"
    amt = (F.col("units") / F.lit(UNIT_SCALE)).cast(MONEY)
    zero = F.lit(0).cast(MONEY)
    s = matches.withColumn("status", F.when(F.col("matched_row_no").isNotNull(), F.lit(RECONCILED))
                           .otherwise(F.lit(UNRECONCILED)))
    agg = s.groupBy(label_col).agg(
        F.coalesce(F.sum(F.when(is_left, amt)), zero).alias("lt"),
        F.coalesce(F.sum(F.when(~is_left, amt)), zero).alias("rt"),
        F.coalesce(F.sum(F.when(is_left & ok, amt)), zero).alias("rl"),
        F.coalesce(F.sum(F.when(is_left & ~ok, amt)), zero).alias("ul"),
        F.coalesce(F.sum(F.when(~is_left & ok, amt)), zero).alias("rr"),
        F.coalesce(F.sum(F.when(~is_left & ~ok, amt)), zero).alias("ur"),
        F.count_if(is_left & ok).alias("left_rows_reconciled"),
        F.count_if(is_left & ~ok).alias("left_rows_unreconciled"),
        F.count_if(~is_left & ok).alias("right_rows_reconciled"),
        F.count_if(~is_left & ~ok).alias("right_rows_unreconciled"),
    )
    def d(c: str) -> Column:
        return F.col(c).cast("double")

    return agg.select(
        label_col, d("lt").alias("left_total"), d("rt").alias("right_total"),
        (F.col("lt") - F.col("rt")).cast("double").alias("difference"),
        d("rl").alias("reconciled_left"), d("ul").alias("unreconciled_left"),
        d("rr").alias("reconciled_right"), (-F.col("ur")).cast("double").alias("unreconciled_right"),
        *[F.col(c).cast("bigint").alias(c) for c in (
            "left_rows_reconciled", "left_rows_unreconciled",
            "right_rows_reconciled", "right_rows_unreconciled")],
    )
