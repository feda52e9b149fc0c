"""Tag classifiers trained and applied with joins and aggregations.

A multinomial naive-Bayes model is a table of token counts per class, so it
is learned with one grouped count and applied with one join on tokens; each
prediction is restricted to the row's own candidate classes. Counts of a
frequent token are combined map-side like any other aggregation. A few classes
and tokens make up most of the rows to score, so a model of moderate size goes
to the rows, rather than the rows to the task that holds their class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Model tables of up to so many rows are copied to every executor.
MOST_COPIED = 200_000


def tokens(*texts: Column) -> Column:
    """Lower-cased word tokens of the given texts."""
    joined = F.lower(F.concat_ws(" ", *texts))
    return F.filter(F.split(joined, "[^\\p{L}\\p{N}]+"), lambda t: t != "")


def train_counts(train: DataFrame, scope: Sequence[str], label: str, features: str) -> tuple[DataFrame, DataFrame]:
    """(token counts per scope, class and token; class totals and document counts per scope and class)."""
    scope = list(scope)
    tok = train.select(*scope, label, F.explode(features).alias("token"))
    counts = tok.groupBy(*scope, label, "token").agg(F.count(F.lit(1)).alias("c"))
    classes = train.select(*scope, label, F.size(features).alias("n")).groupBy(*scope, label).agg(
        F.count(F.lit(1)).alias("docs"), F.sum("n").alias("tokens"))
    return counts, classes


def copied_if_small(model: DataFrame) -> DataFrame:
    """``model`` with a broadcast hint if it is small, by its true size: Spark's estimate is that of the training rows."""
    return F.broadcast(model) if model.count() <= MOST_COPIED else model


def predict(score: DataFrame, ids: Sequence[str], scope: Sequence[str], candidates: str, features: str,
            counts: DataFrame, classes: DataFrame, label: str, vocabulary: int, name_weight: float = 0.0) -> DataFrame:
    """Most probable candidate per row: log prior plus smoothed log likelihood of its tokens.

    Candidates never seen in training keep the smoothed prior, so every row
    gets one of its own candidates. ``name_weight`` adds a bonus per token the
    row shares with the candidate's own name. Ties go to the earlier candidate.
    """
    ids, scope = list(ids), list(scope)
    pairs = score.select(*ids, *scope, F.posexplode(candidates).alias("cand_pos", label), features)
    # Texts are counted before the joins: no shuffle carries them once for each candidate.
    rows = pairs.select(*ids, *scope, "cand_pos", label, F.size(features).alias("_size"),
                        F.size(F.array_intersect(F.col(features), tokens(F.col(label)))).alias("_overlap"))
    rows = rows.join(copied_if_small(classes), [*scope, label], "left")
    scope_docs = classes.groupBy(*scope).agg(F.sum("docs").alias("scope_docs"), F.count(F.lit(1)).alias("k"))
    rows = rows.join(copied_if_small(scope_docs), scope, "left")
    prior = F.log((F.coalesce("docs", F.lit(0)) + 1) / (F.coalesce("scope_docs", F.lit(0)) + F.coalesce("k", F.lit(0)) + 1))
    base = prior - F.col("_size") * F.log(F.coalesce("tokens", F.lit(0)) + F.lit(vocabulary))
    rows = rows.select(*ids, "cand_pos", label, (base + F.lit(name_weight) * F.col("_overlap")).alias("_base"))
    tok = pairs.select(*ids, *scope, label, F.explode(features).alias("token"))
    hits = tok.join(copied_if_small(counts), [*scope, label, "token"], "inner").groupBy(*ids, label).agg(
        F.sum(F.log(F.col("c") + 1)).alias("_hit"))
    scored = rows.join(hits, [*ids, label], "left").withColumn(
        "_score", F.col("_base") + F.coalesce("_hit", F.lit(0.0)))
    best = F.max_by(F.col(label), F.struct(F.col("_score"), -F.col("cand_pos")))
    return scored.groupBy(*ids).agg(best.alias("predicted"))
