"""Ranked word search: the documents that fit each query text best, by integer scores.

How much a term counts for a document is a point in a grid of terms and documents. Each task holds
the grid of some documents as a treap of quadrants: a cell that covers a range of terms and a range
of documents keeps the largest impact in it, and empty quadrants are left out. A query follows one
path for each of its terms through the cells of the same document range; the sum of their maxima
bounds every document there. The range with the highest bound is halved first, and ranges that can
no longer reach the best documents found are dropped, so few documents are ever scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.session import read_table

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; here by UTF-8 byte.
IN_TERM = np.zeros(256, bool)
IN_TERM[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += 32
#: Bytes of text that are split at once, points of the grid in one task, and queries in one task.
SLICE_BYTES, GRID_POINTS, GRID_QUERIES = 2_000_000, 1_000_000, 1_000
#: So many different query terms are sent to the tasks that read documents, which then keep no others.
SENT_TERMS = 1_000_000
#: Document ranges that are halved in one step.
TOGETHER = 512


def term_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(start, hash)`` of every term in UTF-8 bytes. Only A-Z count as their lower-case letters."""
    edge = np.diff(IN_TERM[text].astype(np.int8), prepend=0, append=0)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    length = end - start
    place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    mixed = (LOWER[text[np.repeat(start, length) + place]] + (place.astype(np.uint64) << np.uint64(8)) + np.uint64(1))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 0x9E3779B97F4A7C15)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    total = np.append(np.uint64(0), np.cumsum(mixed ^ mixed >> np.uint64(32)))
    return start, (total[np.cumsum(length)] - total[np.cumsum(length) - length]).view(np.int64)


def count_terms(rows: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    """``id, n, terms, counts``: the length and the different terms of each text that has any.

    ``rows`` has ``id`` and ``text``. Terms are given by their hashes; with ``known``, a sorted list of
    hashes, only those are kept.
    """
    shared = None if known is None else rows.sparkSession.sparkContext.broadcast(known)

    def count(ids: pa.Array, text: np.ndarray, begins: np.ndarray) -> pa.RecordBatch:
        start, term = term_hashes(text)
        owner = np.searchsorted(begins, start, "right") - 1
        n = np.bincount(owner, minlength=len(ids))
        if shared is None:
            listed, number = np.unique(term, return_inverse=True)
        else:
            listed = shared.value
            number = np.minimum(np.searchsorted(listed, term), max(len(listed) - 1, 0))
            found = listed[number] == term if len(listed) else np.zeros(len(term), bool)
            owner, number = owner[found], number[found]
        pair, counts = np.unique(owner * max(len(listed), 1) + number, return_counts=True)
        owner, number = np.divmod(pair, max(len(listed), 1))
        offsets = pa.array(np.searchsorted(owner, np.arange(len(ids) + 1)).astype(np.int32))
        batch = pa.RecordBatch.from_arrays([
            ids, pa.array(n), pa.ListArray.from_arrays(offsets, pa.array(listed[number] if len(number) else number)),
            pa.ListArray.from_arrays(offsets, pa.array(counts))], ["id", "n", "terms", "counts"])
        return batch.filter(pa.array(n > 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A line break after each text keeps their terms apart.
            texts = [(t or b"") + b"\n" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            begins = np.cumsum([0] + [len(t) for t in texts[:-1]])
            cuts = np.flatnonzero(np.diff(begins // SLICE_BYTES, prepend=-1))
            for a, b in zip(cuts, np.append(cuts[1:], len(texts))):
                text = np.frombuffer(b"".join(texts[a:b]), np.uint8)
                yield count(batch.column(0).slice(a, b - a), text, begins[a:b] - begins[a])

    return rows.select("id", "text").mapInArrow(run, "id long, n long, terms array<long>, counts array<long>")


class ImpactTreap:
    """The largest impact in every non-empty quadrant of a grid of terms (rows) and documents (columns)."""

    def __init__(self, row: np.ndarray, column: np.ndarray, impact: np.ndarray):
        self.height = int(max(row.max(), column.max())).bit_length()
        code = np.zeros(len(row), np.int64)
        for bit in range(self.height):
            code |= (row >> bit & 1) << (2 * bit + 1) | (column >> bit & 1) << 2 * bit
        order = np.argsort(code)
        code, top = code[order], impact[order]
        # Node 0 is the empty quadrant. Levels follow each other from single points up to the root.
        tops, children, first = [np.zeros(1, np.int64), top], [np.zeros((1 + len(top), 4), np.int32)], 1
        for _ in range(self.height):
            above = code >> 2
            new = np.flatnonzero(np.diff(above, prepend=-1))
            child = np.zeros((len(new), 4), np.int32)
            child[np.cumsum(np.diff(above, prepend=-1) != 0) - 1, code & 3] = first + np.arange(len(code))
            first += len(code)
            code, top = above[new], np.maximum.reduceat(top, new)
            tops.append(top)
            children.append(child)
        self.top, self.child, self.root = np.concatenate(tops), np.concatenate(children), first

    def best(self, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """``(column, score)`` of the ``k`` columns with the highest sums over ``rows``, and of all that tie with the last."""
        level, column = np.array([self.height]), np.zeros(1, np.int64)
        nodes = np.full((1, len(rows)), self.root, np.int32)
        bound = self.top[nodes].sum(1)
        columns, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        while len(bound):
            chosen = np.zeros(len(bound), bool)
            chosen[np.argpartition(-bound, TOGETHER)[:TOGETHER] if len(bound) > TOGETHER else slice(None)] = True
            done = chosen & (level == 0)
            if done.any():
                columns, scores = np.append(columns, column[done]), np.append(scores, bound[done])
                if len(scores) >= k:
                    least = max(least, np.partition(scores, -k)[-k])
                    columns, scores = columns[scores >= least], scores[scores >= least]
            halved, rest = chosen & ~done, ~chosen
            down = level[halved] - 1
            quadrant = (rows >> down[:, None] & 1) << 1
            parts = [self.child[nodes[halved], quadrant + side] for side in (0, 1)]
            nodes = np.concatenate([nodes[rest], *parts])
            level = np.concatenate([level[rest], down, down])
            column = np.concatenate([column[rest], column[halved] << 1, column[halved] << 1 | 1])
            bound = np.concatenate([bound[rest], *[self.top[part].sum(1) for part in parts]])
            able = bound >= least
            nodes, level, column, bound = nodes[able], level[able], column[able], bound[able]
        return columns, scores


def _search_grid(asked: pd.DataFrame, docs: pd.DataFrame, k: int, documents: int, length: int) -> pd.DataFrame:
    found = [pd.DataFrame({"item_id": np.zeros(0, np.int64), "doc_id": np.zeros(0, np.int64), "score": np.zeros(0, np.int64)})]
    if len(docs) and len(asked):
        # Documents of like length stand together, as do terms of like weight: their impacts are alike.
        docs = docs.sort_values(["n", "id"])
        weights = asked[["term", "w"]].drop_duplicates().sort_values(["w", "term"])
        row_of = pd.Series(np.arange(len(weights)), weights["term"])
        row = row_of.index.get_indexer(np.concatenate(docs["terms"].to_list()))
        column = np.repeat(np.arange(len(docs)), docs["terms"].str.len())
        tf, known = np.concatenate(docs["counts"].to_list()), row >= 0
        row, column, tf = row[known], column[known], tf[known]
        m = 100 - 50 + (50 * docs["n"].to_numpy() * documents) // length
        impact = weights["w"].to_numpy()[row] * ((1_000_000_000 * tf) // (1_000 * tf + 20 * m[column]))
        if len(row):
            treap, ids = ImpactTreap(row, column, impact), docs["id"].to_numpy()
            for item, terms in asked.groupby("item_id")["term"]:
                column, score = treap.best(row_of[terms].to_numpy(), k)
                best = np.lexsort((ids[column], -score))[:k]
                found.append(pd.DataFrame({"item_id": item, "doc_id": ids[column[best]], "score": score[best]}))
    return pd.concat(found)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, doc_key: str = "doc_id", item_key: str = "item_id",
                   text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents with the highest scores above 0 for each item.

    A document's score sums, over the item's different terms, ``w * (10**9 * tf div (1000 * tf + 20 * m))``:
    ``w`` is 1000 times the logarithm of how rare the term is, and ``m`` tells how long the document is
    beside the average one. Equal scores go to the smaller ``doc_id``. Null and empty texts hold no term.
    Items that share an id are one item. Repeated documents are ranked each. Items and documents without
    an id are left out. Long texts are read whole; other columns are not read.
    """
    def ready(df: DataFrame, key: str) -> DataFrame:
        return df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    wanted = count_terms(ready(items, item_key)).select(F.col("id").alias("item_id"), F.explode("terms").alias("term"))
    wanted = wanted.distinct().checkpoint()
    vocabulary = wanted.select("term").distinct()
    known = None
    if vocabulary.count() <= SENT_TERMS:
        known = np.sort(vocabulary.toPandas()["term"].to_numpy(np.int64))
    counted = count_terms(ready(docs, doc_key), known).checkpoint()
    size = counted.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(1)).alias("length"),
                       F.sum(F.size("terms")).alias("points")).first()
    frequency = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * size["documents"] + 2) / (2.0 * F.col("df") + 1)))
    wanted = wanted.join(frequency, "term").select("item_id", "term", weight.alias("w")).where("w > 0").checkpoint()

    blocks = max(1, -(-(size["points"] or 0) // GRID_POINTS))
    parts = max(1, -(-wanted.select("item_id").distinct().count() // GRID_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = wanted.select("*", F.pmod(F.xxhash64("item_id"), F.lit(parts)).cast("int").alias("part"), every(blocks).alias("block"))
    grid = counted.select("*", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), every(parts).alias("part"))
    best = asked.groupBy("part", "block").cogroup(grid.groupBy("part", "block")).applyInPandas(
        lambda a, g: _search_grid(a, g, k, size["documents"], size["length"]), "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item_id").alias(item_key), "rank", F.col("doc_id").alias(doc_key), "score")


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents nearest to each benchmark item by their words."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
