"""Approximate nearest neighbours by counting collisions on single projections.

Every vector is projected on random orthogonal lines, and each line keeps its values in a
sorted array. A query opens a window around its own value on every line; a vector collides
on a line if it falls into the window. The windows widen step by step (virtual rehashing:
the arrays stay as they are) until enough vectors collide on enough lines. These, and only
these, are compared with the query on the original vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.session import read_table

INDEX_ROWS, QUERY_ROWS = 16_384, 1_024


def usable(vector: Column) -> Column:
    """True for vectors that are not null or zero and hold finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, vectors: np.ndarray, longest: float, seed: int = 11):
        n, d = vectors.shape
        # One more coordinate makes all lengths equal, so that the nearest vector has the largest inner product.
        unit = vectors / longest
        rest = np.sqrt(np.maximum(1 - (unit * unit).sum(1), 0))
        self.lines = np.linalg.qr(np.random.default_rng(seed).normal(size=(d + 1, d + 1)))[0]
        values = np.column_stack([unit, rest]) @ self.lines
        self.order = np.argsort(values, axis=0, kind="stable").T.astype(np.int32)
        # The arrays of all lines stand one after the other, eight apart, and are searched in one call.
        self.apart = 8.0 * np.arange(d + 1)
        self.sorted = (np.take_along_axis(values, self.order.T, 0) + self.apart).T.ravel()
        self.n, self.width = n, 1 / math.sqrt(d + 1)

    def candidates(self, query: np.ndarray, collisions: float, least: int) -> np.ndarray:
        """Vectors that collide with ``query`` on a share of ``collisions`` of the lines; at least ``least``."""
        lines = len(self.lines)
        centre = np.append(query / np.linalg.norm(query), 0) @ self.lines + self.apart
        offset = np.arange(lines) * self.n
        missed, low, high = np.full(self.n, 0, np.int32), None, None
        allowed = int((1 - collisions) * lines)
        width = 1.6 * self.width
        while True:
            new_low = np.searchsorted(self.sorted, centre - width, "left") - offset
            new_high = np.searchsorted(self.sorted, centre + width, "right") - offset
            if low is None:
                parts = [p for o, a, b in zip(self.order, new_low, new_high) for p in (o[:a], o[b:])]
                missed += np.bincount(np.concatenate(parts), minlength=self.n).astype(np.int32)
            else:
                parts = [p for o, a, b, c, d in zip(self.order, new_low, low, high, new_high) for p in (o[a:b], o[c:d])]
                missed -= np.bincount(np.concatenate(parts), minlength=self.n).astype(np.int32)
            low, high = new_low, new_high
            found = np.flatnonzero(missed <= allowed)
            if len(found) >= min(least, self.n):
                return found
            width *= 1.08


def search(index: DataFrame, queries: DataFrame, key: str, vector: str, k: int = 20, collisions: float = 0.9,
           verified_share: float = 0.1) -> DataFrame:
    """``query_id, rank, <key>, score``: the ``k`` largest inner products found for each query.

    Index and queries are dealt to blocks of bounded size, and every block of queries meets every
    block of the index. In each, windows widen until ``verified_share`` of the block (and 10 ``k``
    at least) collide on a share of ``collisions`` of the lines. A query does not find vectors with
    its own key. Ties go to the smaller key. Unusable vectors take no part (see ``usable``), nor do
    vectors meet others of another length; repeated rows count once; empty tables give no rows.
    """
    def ready(df: DataFrame) -> DataFrame:
        kept = df.where(usable(F.col(vector))).select(F.col(key).cast("long").alias("id"),
                                                      F.col(vector).cast("array<double>").alias("v"))
        return kept.distinct().withColumn("d", F.size("v"))

    index, queries = ready(index), ready(queries)
    size = index.agg(F.count("*").alias("n"), F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)))
                     .alias("longest")).first()
    longest = size["longest"] or 1.0
    index_blocks = max(1, math.ceil(size["n"] / INDEX_ROWS))
    query_blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))
    by_id = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("*", by_id(query_blocks).alias("q"), every(index_blocks).alias("b"))
    right = index.select("*", by_id(index_blocks).alias("b"), every(query_blocks).alias("q"))

    def nearest(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(block):
            ids, vectors = block["id"].to_numpy(), np.stack(block["v"])
            lines = CollisionIndex(vectors, longest)
            for query_id, query in zip(asked["id"], asked["v"]):
                near = lines.candidates(query, collisions, max(10 * k, int(verified_share * len(ids))))
                near = near[ids[near] != query_id]
                score = (vectors[near] * query).sum(1)
                if len(near) > k:
                    enough = score >= np.partition(score, -k)[-k]
                    near, score = near[enough], score[enough]
                best = np.lexsort((ids[near], -score))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "id": ids[near[best]], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    pairs = left.groupBy("d", "q", "b").cogroup(right.groupBy("d", "q", "b")).applyInPandas(
        nearest, "query_id long, id long, score double")
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, searched among all embeddings."""
    vectors = read_table(spark, folder, "embeddings")
    return search(vectors, vectors.where("vec_id % 20 = 0"), "vec_id", "embedding")
