"""Find and remove benchmark passages in training documents.

Benchmark texts are cut into windows of words. A bit filter over the hashes of these
windows goes to every executor, and each training document is scanned against it once.
Windows that pass are verified on the words themselves, so a collision of hashes cannot
mark a clean document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.spans import rewrite_text
from ledgerloom.session import read_table

#: What separates words once ASCII letters are lower-cased.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
GAP_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Benchmark windows up to this number are broadcast; more are joined by a shuffle.
BROADCAST_WINDOWS = 500_000
#: Bits of the filter that every executor scans with.
FILTER_BITS = 1 << 20


def words(text: Column) -> Column:
    """ASCII letters lower-cased, then runs of digits, letters and non-ASCII characters."""
    pieces = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), f"{GAP}+")
    return F.filter(pieces, lambda w: w != "")


def benchmark_windows(items: DataFrame, item_id: str, text: str, size: int) -> DataFrame:
    """``window, n, items``: each distinct window with the ids of the items that hold it.

    An item of fewer than ``size`` words is one window; one without words has none.
    """
    cut = items.select(F.col(item_id).cast("string").alias("item"), words(F.col(text)).alias("w")).where("size(w) > 0")
    every = F.transform(F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1))),
                        lambda i: F.slice("w", i, size))
    return cut.select("item", F.explode(every).alias("window")).groupBy("window").agg(
        F.collect_set("item").alias("items")).withColumn("n", F.size("window"))


def _slot(hashes: Column, at: Column, n: int) -> Column:
    """The filter's bit for the ``n`` words from position ``at``."""
    return F.pmod(F.xxhash64(*[F.get(hashes, at + i) for i in range(n)]), F.lit(FILTER_BITS))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it several times."""
    return F.transform(F.array(value), use)[0]


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", size: int = 10,
                  carry: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``hits`` and ``items`` to every row of ``docs`` (only its columns ``carry``, if given).

    ``hits`` are the merged ranges of words (``start`` from 0, ``end`` excluded) that lie in
    a benchmark window, and ``items`` the sorted ids of the items found, as text. Null and
    empty texts have no words; items without words are never found.
    """
    windows = benchmark_windows(items, item_id, item_text, size)
    sizes = {r["n"]: r["count"] for r in windows.groupBy("n").count().collect()}  # at most ``size`` rows
    if sum(sizes.values()) <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    hashed = benchmark_windows(items, item_id, item_text, size).withColumn(
        "h", F.transform("window", lambda w: F.xxhash64(w)))
    slot = F.lit(None).cast("long")
    for n in sizes:
        slot = F.when(F.col("n") == n, _slot(F.col("h"), F.lit(0), n)).otherwise(slot)
    # 64 bits a row, so that the table has at most FILTER_BITS / 64 rows, whatever the benchmark's size.
    cells = hashed.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 64).cast("int").alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(slot % 64 AS INT)))").alias("bits"))
    table = [0] * (FILTER_BITS // 64)
    for r in cells.collect():
        table[r["cell"]] = r["bits"]
    bits = F.split(F.lit(",".join(map(str, table))), ",").cast("array<long>")

    def passing(n: int) -> Column:
        def test(hashes: Column) -> Column:
            at = F.sequence(F.lit(0), F.size("_w") - n)
            return F.filter(at, lambda i: _let(_slot(hashes, i, n), lambda s: F.getbit(
                F.get(bits, F.floor(s / 64).cast("int")), (s % 64).cast("int")) == 1))

        found = _let(F.transform("_w", lambda w: F.xxhash64(w)), test)
        return F.when(F.size("_w") >= n, F.transform(found, lambda i: F.struct(
            i.cast("int").alias("start"), F.slice("_w", i + 1, n).alias("window")))).otherwise(F.array())

    own = [c for c in carry or docs.columns if c not in ("n_words", "hits", "items")]
    rows = docs.select(F.struct(*own).alias("_row"), words(F.col(text)).alias("_w"))
    candidates = F.concat(*[passing(n) for n in sorted(sizes)]) if sizes else F.array().cast(
        "array<struct<start:int,window:array<string>>>")
    rows = rows.select("_row", F.size("_w").alias("n_words"), candidates.alias("_c"),
                       F.monotonically_increasing_id().alias("_id"))
    verified = rows.select("*", F.explode_outer("_c").alias("_one")).drop("_c").join(
        windows.select(F.col("window").alias("_window"), "n", "items"), F.col("_one.window") == F.col("_window"), "left")
    at = F.struct(F.col("_one.start").alias("start"), (F.col("_one.start") + F.col("n")).alias("end"))
    grouped = verified.groupBy("_id").agg(
        F.first("_row").alias("_row"), F.first("n_words").alias("n_words"),
        F.array_sort(F.collect_set(F.when(F.col("n").isNotNull(), at))).alias("_ranges"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return grouped.select("_row.*", "n_words", merge_ranges(F.col("_ranges")).alias("hits"), "items")


def merge_ranges(ranges: Column) -> Column:
    """Sorted ranges with those that overlap or touch joined into one."""
    def step(done: Column, r: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], r["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (r["start"] <= F.try_element_at(done, F.lit(-1))["end"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(r)))

    return F.aggregate(ranges, F.array().cast("array<struct<start:int,end:int>>"), step)


def _hit_words() -> Column:
    return F.aggregate("hits", F.lit(0), lambda n, h: n + h["end"] - h["start"])


def remove_passages(docs: DataFrame, items: DataFrame, text: str = "text", drop_share: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages.

    A document of which at least ``drop_share`` of the words are hit is dropped; from
    others only the hit words go. Documents without a hit, null and empty ones included,
    stay as they are.
    """
    # Each word with what follows it, so that the pieces join up to the text again.
    body = F.col("text")
    pieces = F.split(body, f"(?<={GAP_ANY_CASE})(?!{GAP_ANY_CASE})")
    first = F.when(F.regexp_like(body, F.lit(f"^{GAP_ANY_CASE}")), 1).otherwise(0)
    kept = F.filter(pieces, lambda _, i: ~F.exists("hits", lambda h: (i - first >= h["start"]) & (i - first < h["end"])))
    return rewrite_text(
        docs, text,
        lambda rows: find_passages(rows, items).where((F.size("hits") == 0) | (_hit_words() < drop_share * F.col("n_words"))),
        F.when(F.size("hits") == 0, body).otherwise(F.array_join(kept, "")))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"),
                          carry=["doc_id"])
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), _hit_words().cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))
