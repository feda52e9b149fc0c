"""Order-dependent operators that stay parallel on large or skewed groups.

Spark rows have no position, and a window over a whole group runs in one
task. These helpers cut each group's order range into fixed-width buckets,
count per bucket with a partial aggregation, and only rank the rows of the
few buckets where a position actually matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUCKET_WIDTH = 1024


def drop_edges(df: DataFrame, group: Sequence[str], order: str, top: int, bottom: int,
               width: int = BUCKET_WIDTH) -> DataFrame:
    """Drop the first ``top`` and last ``bottom`` rows of every group in ``order``.

    ``order`` must be integral. Rows sharing an order value are counted
    separately and their relative order is arbitrary. Only rows in buckets that
    touch a group's first ``top`` or last ``bottom`` positions are ranked; the
    rest are kept without any window.
    """
    group = list(group)
    b = df.withColumn("_b", F.floor(F.col(order) / F.lit(width)))
    counts = b.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    by_group = Window.partitionBy(*group)
    before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = (counts.withColumn("_off", F.coalesce(F.sum("_bn").over(before), F.lit(0)))
              .withColumn("_total", F.sum("_bn").over(by_group)))
    counts = counts.withColumn(
        "_edge", (F.col("_off") < F.lit(top)) | (F.col("_off") + F.col("_bn") > F.col("_total") - F.lit(bottom)))
    joined = b.join(counts, [*group, "_b"], "inner")
    inner = joined.filter(~F.col("_edge"))
    edge = joined.filter(F.col("_edge"))
    pos = F.col("_off") + F.row_number().over(Window.partitionBy(*group, "_b").orderBy(order)) - 1
    edge = edge.withColumn("_pos", pos).filter(
        (F.col("_pos") >= F.lit(top)) & (F.col("_pos") < F.col("_total") - F.lit(bottom))).drop("_pos")
    cols = df.columns
    return inner.select(*cols).unionByName(edge.select(*cols))


def forward_fill(df: DataFrame, value: str, is_missing: Column, order: Sequence[str], width: int = BUCKET_WIDTH,
                 out: str = "_filled", backward: bool = False, within_part: bool = False) -> DataFrame:
    """Carry the last present ``value`` forward through the whole table in ``order``.

    ``order`` is (partition column, integral position). With ``backward``, the next present value is
    carried back instead; with ``within_part``, none passes from one partition value to another. Rows
    are filled inside their bucket with a window; each bucket receives what the buckets before it end
    with, and each partition what the partitions before it end with. Rows with equal order values see
    each other's value.
    """
    part, pos = order
    along, latest = (F.desc, F.min_by) if backward else (F.asc, F.max_by)
    b = df.withColumn("_b", F.floor(F.col(pos) / F.lit(width))).withColumn("_v", F.when(~is_missing, F.col(value)))
    w_in = Window.partitionBy(part, "_b").orderBy(along(pos)).rangeBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_in", F.last("_v", ignorenulls=True).over(w_in))
    lasts = b.groupBy(part, "_b").agg(latest("_v", F.when(F.col("_v").isNotNull(), F.col(pos))).alias("_last"))
    w_prev = Window.partitionBy(part).orderBy(along("_b")).rowsBetween(Window.unboundedPreceding, -1)
    carry = lasts.withColumn("_carry", F.last("_last", ignorenulls=True).over(w_prev)).select(part, "_b", "_carry")
    if not within_part:
        ends = lasts.groupBy(part).agg(latest("_last", F.when(F.col("_last").isNotNull(), F.col("_b"))).alias("_end"))
        w_part = Window.orderBy(along(part)).rowsBetween(Window.unboundedPreceding, -1)
        before = ends.select(part, F.last("_end", ignorenulls=True).over(w_part).alias("_before"))
        carry = carry.join(before, part).withColumn("_carry", F.coalesce("_carry", "_before")).drop("_before")
    return (b.join(carry, [part, "_b"], "left")
            .withColumn(out, F.coalesce(F.col("_in"), F.col("_carry")))
            .drop("_b", "_v", "_in", "_carry"))


def exact_quantile_rank(df: DataFrame, column: str, rank: int, probes: int = 64) -> float | None:
    """The value at 0-based ``rank`` of the non-NULL values of ``column``, exactly.

    Approximate quantiles propose split points; one aggregation counts values
    below and at each point; the search continues inside the one interval that
    holds the rank until a split point has it. Every pass is a distributed
    aggregation that leaves out at least the points themselves, so the search
    ends, and only counts reach the driver. NaN counts as missing.
    """
    data = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    if rank >= data.count():
        return None
    while True:
        points = sorted(set(data.approxQuantile("v", [(i + 1) / (probes + 1) for i in range(probes)], 0.001)))
        aggs = []
        for i, t in enumerate(points):
            aggs += [F.count_if(F.col("v") < F.lit(t)).alias(f"lt{i}"), F.count_if(F.col("v") <= F.lit(t)).alias(f"le{i}")]
        row = data.agg(*aggs).collect()[0]
        lower_bound, lower_count = None, 0
        for i, t in enumerate(points):
            lt, le = row[f"lt{i}"], row[f"le{i}"]
            if le > rank:
                if lt <= rank:
                    return float(t)
                break
            lower_bound, lower_count = t, le
        else:
            i = len(points)
        upper = points[i] if i < len(points) else None
        cond = F.lit(True)
        if lower_bound is not None:
            cond = cond & (F.col("v") > F.lit(lower_bound))
        if upper is not None:
            cond = cond & (F.col("v") < F.lit(upper))
        data = data.filter(cond)
        rank -= lower_count


def exact_median(df: DataFrame, column: str) -> float | None:
    """Exact median (mean of the two middle values for an even count)."""
    n = df.filter(F.col(column).isNotNull() & ~F.isnan(F.col(column).cast("double"))).count()
    if n == 0:
        return None
    a = exact_quantile_rank(df, column, (n - 1) // 2)
    b = a if n % 2 else exact_quantile_rank(df, column, n // 2)
    return None if a is None or b is None else (a + b) / 2.0


#: Slices of values for each doubling, when medians are looked for.
SLICES = 4_096


def value_slice(column: str) -> Column:
    """A number that never falls as the value rises: the place of its logarithm, mirrored below zero."""
    v = F.col(column).cast("double")
    height = F.floor(F.least(F.log2(F.abs(v)), F.lit(1_025.0)) * SLICES) + 1_100 * SLICES
    return F.when(F.isnan(v), 2_200 * SLICES).when(v == 0, 0).when(v < 0, -height).otherwise(height)


def grouped_exact_median(df: DataFrame, group: Sequence[str], column: str, out: str) -> DataFrame:
    """Exact median per group from value counts; NaN counts as the largest value.

    Values are counted by slices first, and only the one or two slices that hold the middle of a group are
    ranked value by value. So the work on a group spreads over many tasks, however large the group is.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(
        F.struct(*group).alias("_g"), F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_c")).withColumn(
        "_slice", value_slice("_v"))
    whole = Window.partitionBy("_g")
    slices = counts.groupBy("_g", "_slice").agg(F.sum("_c").alias("_s")).select(
        "_g", "_slice", (F.sum("_s").over(whole.orderBy("_slice")) - F.col("_s")).alias("_before"), "_s",
        F.sum("_s").over(whole).alias("_n"))
    first, second = F.floor((F.col("_n") - 1) / 2), F.floor(F.col("_n") / 2)
    middle = slices.where((F.col("_before") <= second) & (first < F.col("_before") + F.col("_s"))).drop("_s")
    ranked = counts.join(middle, ["_g", "_slice"]).withColumn(
        "_end", F.col("_before") + F.sum("_c").over(Window.partitionBy("_g", "_slice").orderBy("_v")))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_end") - F.col("_c") <= rank) & (rank < F.col("_end")), F.col("_v")))

    return ranked.groupBy("_g").agg(((at(first) + at(second)) / 2).cast("double").alias(out)).select("_g.*", out)


def first_k_by(df: DataFrame, group: Sequence[str], value: str, pos: str, k: int, spread: int = 64,
               out: str = "items") -> DataFrame:
    """Per group, the ``k`` values with the smallest ``pos``, as an ordered array.

    Ranking runs in two rounds: first within ``spread`` hash slices of each
    group, then over the at most ``k * spread`` survivors, so a group with
    very many values is ranked by many tasks.
    """
    group = list(group)
    sliced = df.withColumn("_s", F.pmod(F.xxhash64(F.col(value)), F.lit(spread)))
    w1 = Window.partitionBy(*group, "_s").orderBy(pos, value)
    first = sliced.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    w2 = Window.partitionBy(*group).orderBy(pos, value)
    best = first.withColumn("_r", F.row_number().over(w2)).filter(F.col("_r") <= k)
    return best.groupBy(*group).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", value))), lambda s: s[value]).alias(out))
