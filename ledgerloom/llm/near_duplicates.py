"""Join documents whose five-word shingles overlap, by a tree over count vectors.

The shingles of a document are hashed into groups, and the number in each group makes the
document a point. Two documents share at most the sum of the smaller of their counts, group
by group. The same holds for boxes around many points, so the boxes of a packed tree rule out
most pairs at once. Pairs whose bound reaches the threshold are verified on the shingles.

Points meet in one tree only if they share one of their smallest shingle hashes. For two
documents of similarity ``s`` each of the ``KEYS`` smallest hashes of both is shared with
chance ``s``: at 0.75 fewer than one linked pair in ten million shares none. Where that is not
enough, ``exact`` files a document under so many hashes that every linked pair shares one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.codepoints import MIX, slices
from ledgerloom.llm.components import connected_components
from ledgerloom.llm.joins import broadcast_if_small
from ledgerloom.session import read_table

SHINGLE = 5
GROUPS = 256
#: Smallest shingle hashes under which each document is filed, however many others hold them.
KEYS = 12
LEAF, BLOCK = 32, 1_024
#: Partners that each document meets under each of its keys, round by round, before the trees are built.
PARTNERS = (1, 4)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, ends)``: the distinct shingle hashes of each text in ascending order, and where they end.

    Words are runs between ASCII white space, with A-Z in lower case. A text of fewer than five
    words has one shingle of all its words; one without words has none.
    """
    joined = "\n".join((t or "").replace("\n", " ") for t in texts) + "\n"
    chars = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    text = np.cumsum(chars == 10) - (chars == 10)
    blank = (chars == 32) | ((chars >= 9) & (chars <= 13))
    start = np.flatnonzero(~blank & np.append(True, blank[:-1]))
    if not len(start):
        return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    end = np.flatnonzero(blank & np.append(False, ~blank[:-1]))
    lower = (chars + 32 * ((chars >= 65) & (chars <= 90))).astype(np.uint64)
    place = np.arange(len(chars)) - np.repeat(np.append(0, start), np.diff(np.concatenate([[0], start, [len(chars)]])))
    total = np.append(np.uint64(0), np.cumsum(_mix(lower + (place.astype(np.uint64) << np.uint64(21)) + np.uint64(1))))
    word, owner = _mix(total[end] - total[start]), text[start]
    number = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(number) - number
    hashes, owners = [], []
    for length in range(1, SHINGLE + 1):
        # Only texts of exactly ``length`` words, and for whole shingles all longer ones too.
        fits = number == length if length < SHINGLE else number >= length
        count = np.where(fits, number - length + 1, 0)
        at = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
        h = np.full(len(at), length, np.uint64)
        for i in range(length):
            h = _mix(h + word[at + i])
        hashes.append(h >> np.uint64(1))
        owners.append(np.repeat(np.arange(len(texts)), count))
    h, owner = np.concatenate(hashes).astype(np.int64), np.concatenate(owners)
    order = np.lexsort((h, owner))
    h, owner = h[order], owner[order]
    new = np.append(True, (np.diff(h) != 0) | (np.diff(owner) != 0))
    return h[new], np.cumsum(np.bincount(owner[new], minlength=len(texts)))


def _digest(hashes: np.ndarray) -> int:
    """A 63-bit number that stands for a set of shingles."""
    total = _mix(hashes.astype(np.uint64)).sum(keepdims=True)
    return int(_mix(total + np.uint64(len(hashes)))[0] >> np.uint64(1))


def _describe(batches: Iterator[pd.DataFrame], percent: int | None = None) -> Iterator[pd.DataFrame]:
    """Each text's set in short. With ``percent``, any two sets as similar as that share one of their ``keys``."""
    def n_keys(n: int) -> int:
        # Similar sets share at least ``percent`` of the larger one, so not all of it lies behind these.
        return KEYS if percent is None else n - -(-percent * n // 100) + 1

    for batch in batches:
        for begin, end in slices(batch["text"]):
            h, ends = shingles([t if isinstance(t, str) else None for t in batch["text"].iloc[begin:end]])
            parts = np.split(h, ends[:-1])
            yield pd.DataFrame({
                "doc": batch["doc"].iloc[begin:end].to_numpy(), "id": [_digest(p) for p in parts],
                "n": [len(p) for p in parts],
                "keys": [p[:n_keys(len(p))] for p in parts],
                "point": [zlib.compress(np.bincount(p % GROUPS, minlength=GROUPS).astype(np.uint32).tobytes(), 1)
                          for p in parts]})


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for begin, end in slices(batch["text"]):
            h, ends = shingles(batch["text"].iloc[begin:end].tolist())
            parts = np.split(h, ends[:-1])
            yield pd.DataFrame({"id": [_digest(p) for p in parts], "set": parts})


def _vectors(points: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(map(zlib.decompress, points)), np.uint32).reshape(-1, GROUPS)


def tree_join(points: np.ndarray, sizes: np.ndarray, component: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of different components whose bound allows ``percent`` similarity.

    Points are packed by size into leaves, each with the largest count per group. Leaves are
    compared first, and only leaves that may hold a pair are opened.
    """
    order = np.lexsort((component, sizes))
    points, sizes, component = points[order], sizes[order], component[order]
    starts = np.arange(0, len(order), LEAF)
    box, least, most = np.maximum.reduceat(points, starts), sizes[starts], np.maximum.reduceat(sizes, starts)
    found = []
    for i, a in enumerate(starts):
        # Similar sets share at least s / (1 + s) of their summed sizes.
        near = np.flatnonzero(100 * most[i] >= percent * least[i:]) + i
        bound = np.minimum(box[i], box[near]).sum(1)
        for j in near[(100 + percent) * bound >= percent * (least[i] + least[near])]:
            left, right = slice(a, a + LEAF), slice(starts[j], starts[j] + LEAF)
            shared = np.minimum(points[left, None], points[None, right]).sum(-1)
            good = (100 + percent) * shared >= percent * (sizes[left, None] + sizes[None, right])
            good &= component[left, None] != component[None, right]
            x, y = np.nonzero(np.triu(good, 1) if i == j else good)
            found.append((order[a + x], order[starts[j] + y]))
    return tuple(np.concatenate(side) if found else np.zeros(0, int) for side in (list(zip(*found)) or ([], [])))


def _possible(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose points allow ``percent`` similarity."""
    def bounded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in np.array_split(np.arange(len(batch)), len(batch) // 2_000 + 1):
                part = batch.iloc[rows]
                if len(part):
                    shared = np.minimum(_vectors(part["point_a"]), _vectors(part["point_b"])).sum(1)
                    yield part.loc[(100 + percent) * shared >= percent * part["n"].to_numpy(), ["a", "b"]]

    side = lambda x: points.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("point").alias(f"point_{x}"))
    near = pairs.distinct().join(side("a"), "a").join(side("b"), "b").where(
        100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    return near.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "point_a", "point_b").mapInPandas(
        bounded, "a long, b long")


def _verified(pairs: DataFrame, points: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that reach ``percent`` similarity, from the texts themselves."""
    pairs = pairs.distinct().checkpoint()
    needed = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    needed = broadcast_if_small(points.select("id", "doc").join(needed, "id"))
    sets = texts.join(needed, "doc", "left_semi").mapInPandas(_sets, "id long, set array<long>").checkpoint()
    sides = [sets.select(F.col("id").alias(x), F.col("set").alias(f"set_{x}")) for x in "ab"]
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(sides[0], "a").join(sides[1], "b").where(
        100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b").distinct().checkpoint()


def _file_by_smallest_shingles(points: DataFrame) -> DataFrame:
    """``id, key``: the shingles under which each set is filed, if another set is filed there too."""
    filed = points.select("id", F.explode("keys").alias("key"))
    shared = filed.groupBy("key").agg(F.count("*").alias("held")).where("held > 1")
    return filed.join(shared, "key").select("id", "key").checkpoint()


def _open_keys(filed: DataFrame, settled: DataFrame) -> DataFrame:
    """``filed`` with the ``component`` of each set, for keys whose sets are not all connected."""
    labelled = filed.join(settled, "id", "left").withColumn("component", F.coalesce("component", "id"))
    keys = labelled.groupBy("key").agg(F.count("*").alias("held"), F.min("component").alias("low"),
                                       F.max("component").alias("high"))
    return labelled.join(keys.where("low < high").select("key", "held"), "key").checkpoint()


def _partners(opened: DataFrame, number: int) -> DataFrame:
    """Pairs (``a``, ``b``) of each set with ``number`` chosen sets of its key, if not connected yet.

    A single partner is the smallest id, which is mostly the same for all keys of a group of
    copies; several are drawn anew for each key.
    """
    if number == 1:
        picks = [F.min_by(F.struct("id", "component"), "id")]
    else:
        picks = [F.min_by(F.struct("id", "component"), F.xxhash64("id", "key", F.lit(i))) for i in range(number)]
    chosen = opened.groupBy("key").agg(*[p.alias(f"p{i}") for i, p in enumerate(picks)]).select(
        "key", F.array_distinct(F.array(*[f"p{i}" for i in range(number)])).alias("chosen"))
    pairs = opened.join(chosen, "key").select("id", "component", F.explode("chosen").alias("other")).where(
        "component <> other.component")
    return pairs.select(F.least("id", "other.id").alias("a"), F.greatest("id", "other.id").alias("b"))


def _tree_pairs(opened: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) filed together, not yet connected, that the tree cannot rule out.

    A key with many sets is cut into blocks, and every two blocks meet in a tree of their own.
    """
    apart = opened.withColumn("blocks", F.ceil(F.col("held") / BLOCK).cast("int"))
    apart = apart.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    apart = apart.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meeting = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    apart = apart.select("id", "component", meeting.alias("meeting")).checkpoint()
    tasks = max(1, apart.count() // 20_000)

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("meeting", kind="stable")
        ids, sizes, component = (rows[c].to_numpy(np.int64) for c in ("id", "n", "component"))
        vectors = _vectors(rows["point"])
        cuts = np.flatnonzero(np.diff(rows["meeting"].to_numpy())) + 1
        found = []
        for a, b in zip(np.append(0, cuts), np.append(cuts, len(rows))):
            x, y = tree_join(vectors[a:b], sizes[a:b], component[a:b], percent)
            found.append(np.column_stack([np.minimum(ids[a + x], ids[a + y]), np.maximum(ids[a + x], ids[a + y])]))
        return pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b"])

    located = apart.join(points.select("id", "n", "point"), "id")
    return located.groupBy(F.pmod("meeting", F.lit(tasks)).alias("task")).applyInPandas(
        meet, "a long, b long")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75,
                          exact: bool = False) -> DataFrame:
    """``<key>, n_shingles, component_id`` for each row of ``docs``.

    Documents link if their shingle sets have a Jaccard similarity of ``percent`` or more;
    ``component_id`` is the smallest key that links lead to. Null, empty and blank texts link with
    nothing. Rows that repeat, or share a key, are returned each. Other columns are left out.
    With ``exact`` no link can be missed, at the price of a quarter of all shingles being shuffled.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    describe = partial(_describe, percent=percent) if exact else _describe
    described = texts.mapInPandas(describe, "doc long, id long, n int, keys array<long>, point binary").checkpoint()
    # Documents with equal sets are one point, however many they are.
    points = described.where("n > 0").groupBy("id").agg(
        F.min("doc").alias("doc"), F.first("n").alias("n"), F.first("keys").alias("keys"),
        F.first("point").alias("point")).checkpoint()
    filed = _file_by_smallest_shingles(points)
    components = points.select("id", F.col("id").alias("component")).where("false")
    # Groups of copies, however large, settle by a few partners for each set and key. The trees
    # then look at whatever is still apart, so that no link is lost.
    for number in (*PARTNERS, None):
        opened = _open_keys(filed, components)
        if opened.isEmpty():
            break
        pairs = (_possible(_partners(opened, number), points, percent) if number
                 else _tree_pairs(opened, points, percent))
        links = _verified(pairs, points, texts, percent)
        if not links.isEmpty():
            # What is connected already counts as one link for each set.
            components = connected_components(links.union(components.select("id", "component")))
    named = points.select("id", "doc").join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    names = named.groupBy("component").agg(F.min("doc").alias("component_id"))
    return described.select("doc", "id", "n").join(
        named.select("id", "component").join(names, "component"), "id", "left").select(
        F.col("doc").alias(key), F.col("n").cast("long").alias("n_shingles"),
        F.coalesce("component_id", "doc").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document, that of the smallest key, for each group of near copies.

    Documents without words are kept as they are. A null key comes after all others, and
    different texts that share a key are documents of their own. Of equal rows one remains.
    """
    # Keys may be null or shared by different texts, so rows are told apart by key and text.
    row = F.xxhash64(F.col(key), F.col(text), F.col(text).isNull()).alias("_row")
    groups = near_duplicate_groups(docs.select(row, text), "_row", text).distinct()
    named = docs.select(row, F.col(key).alias("_key")).distinct().join(groups, "_row")
    kept = named.groupBy("component_id").agg(
        F.min(F.struct(F.col("_key").isNull(), "_key", "_row")).alias("_first")).select("_first._row")
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_packed"), row, F.col(key).alias("_key"))
    return packed.join(kept, "_row", "left_semi").dropDuplicates(["_row", "_key"]).select("_packed.*")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
