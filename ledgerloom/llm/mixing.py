"""Mix sources to target weights.

Raised to an exponent below one, the token shares of the sources move towards each other:
small sources gain, large ones lose. The exponent is found by narrowing an interval until
the mixture has a wanted entropy, or until no source repeats more often than allowed. The
weights then become a training stream under a token budget: each source is gone through in
epochs, each a new permutation of blocks and of the documents within a block, and the last
epoch ends where the source's budget does.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.joins import broadcast_if_small
from ledgerloom.session import read_table

#: Exponents that one pass over the sources tries.
PARTS = 32
BLOCK_DOCUMENTS = 1_000


def estimated_tokens(text: str = "text") -> Column:
    """A quarter of the bytes, and one token at least."""
    return F.greatest(F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4), F.lit(1)).cast("long")


def find_exponent(sources: DataFrame, budget: float, entropy: float | None = None,
                  most_repeats: float | None = None) -> float:
    """The exponent between 0 and 1 that meets the target; ``sources`` has ``tokens`` per source.

    With ``entropy`` (in nats), the one whose mixture has that entropy; with ``most_repeats``, the
    smallest one for which no source is read more often. A target out of reach gives the nearer end.
    """
    total = sources.agg(F.sum("tokens")).first()[0]
    if not total:
        return 1.0
    share = F.col("tokens") / F.lit(float(total))
    low, high = 0.0, 1.0
    for _ in range(5):
        tried = [low + (high - low) * i / PARTS for i in range(PARTS + 1)]
        sums = []
        for i, a in enumerate(tried):
            power = F.pow(share, F.lit(a))
            sums += [F.sum(power).alias(f"z{i}"), F.sum(power * F.log(share)).alias(f"l{i}"),
                     F.max(power / share).alias(f"r{i}")]
        row = sources.agg(*sums).first()

        def too_even(i: int) -> bool:
            z = row[f"z{i}"]
            if entropy is not None:
                return math.log(z) - tried[i] * row[f"l{i}"] / z > entropy
            return row[f"r{i}"] / z * budget / total > most_repeats

        if not too_even(0):
            return tried[0]
        first_good = next((i for i in range(1, PARTS + 1) if not too_even(i)), None)
        if first_good is None:
            return tried[-1]
        low, high = tried[first_good - 1], tried[first_good]
    return high


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", tokens: Column | None = None,
                budget: int | None = None, entropy: float | None = None, most_repeats: float = 2.0) -> DataFrame:
    """The training stream: ``docs`` with ``n_tokens, weight, epoch, block, position``.

    A document appears once for each epoch that reaches it. Order the stream by ``epoch``, ``block``
    and ``position``. ``budget`` is by default the tokens of ``docs``; no source exceeds its part of
    it. ``tokens`` defaults to an estimate from the text's bytes. Documents without a source form one
    source of their own, repeated rows are documents each, and an empty table gives an empty stream.
    Columns called like the new ones are replaced.
    """
    added = ["n_tokens", "weight", "epoch", "block", "position"]
    # The row is packed, so that none of its columns clashes with those worked out here.
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in added]).alias("_row"),
                      F.col(key).alias("_key"), F.col(source).alias("_source"),
                      (estimated_tokens() if tokens is None else tokens).alias("n_tokens"))
    sources = own.groupBy("_source").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("n")).checkpoint()
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    budget = total if budget is None else budget
    exponent = find_exponent(sources, budget, entropy, most_repeats)
    power = F.pow(F.col("tokens") / F.lit(float(max(total, 1))), F.lit(exponent))
    scale = sources.agg(F.sum(power)).first()[0] or 1.0
    plan = sources.withColumn("weight", power / F.lit(scale)).withColumn("reads", F.col("weight") * budget / F.col("tokens"))
    plan = broadcast_if_small(plan.select(
        F.col("_source").alias("_s"), "weight", F.floor("reads").cast("int").alias("whole"),
        ((F.col("reads") - F.floor("reads")) * F.col("tokens")).alias("left"),
        F.ceil(F.col("n") / BLOCK_DOCUMENTS).cast("long").alias("blocks")))
    # Blocks are dealt by a hash, so that each holds about as many documents however large the source.
    dealt = own.join(plan, F.col("_source").eqNullSafe(F.col("_s"))).withColumn(
        "_block", F.pmod(F.xxhash64(F.lit("block"), "_key"), F.col("blocks")))
    order = F.xxhash64(F.lit("last"), "_block")
    blocks = dealt.groupBy("_s", "_block").agg(F.sum("n_tokens").alias("_tokens"), F.first("left").alias("_left"))
    blocks = blocks.withColumn("_before", F.sum("_tokens").over(
        Window.partitionBy("_s").orderBy(order, "_block")) - F.col("_tokens"))
    last = broadcast_if_small(blocks.where("_before < _left").select(
        F.col("_s").alias("_ls"), F.col("_block").alias("_lb"), (F.col("_left") - F.col("_before")).alias("_room"),
        (F.col("_before") + F.col("_tokens") <= F.col("_left")).alias("_fits")))
    full = dealt.where("whole > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("whole") - 1)))
    partial = dealt.join(last, F.col("_s").eqNullSafe(F.col("_ls")) & (F.col("_block") == F.col("_lb"))).withColumn(
        "epoch", F.col("whole"))
    # Only the one block of each source in which its budget ends is added up document by document.
    within = Window.partitionBy("_s", "_block").orderBy(F.xxhash64("epoch", "_key"), "_key")
    cut = partial.where("NOT _fits").withColumn("_sum", F.sum("n_tokens").over(within)).where("_sum <= _room")
    stream = full.unionByName(partial.where("_fits").select(full.columns)).unionByName(cut.select(full.columns))
    return stream.select(
        "_row.*", "n_tokens", "weight", "epoch",
        F.xxhash64("epoch", "_s", "_block").alias("block"), F.xxhash64("epoch", "_key").alias("position"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The stream of document ids in which no source is read more than 1.25 times."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs.select("doc_id", "source", estimated_tokens().alias("_tokens")),
                       tokens=F.col("_tokens"), most_repeats=1.25).drop("_tokens")
