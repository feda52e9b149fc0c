"""Clean and mix a training corpus: quality, near copies, benchmark leaks, secrets, source weights.

Each stage takes the documents that the stage before it kept, as a table, and returns the
next table. ``run`` applies them in order, writing each result to the checkpoint folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.decontamination import remove_passages
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.near_duplicates import keep_one_of_each_group
from ledgerloom.llm.quality import score_quality
from ledgerloom.llm.secrets import redact_secrets
from ledgerloom.session import checkpoint_dir, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk."""
    scored = score_quality(docs, docs, read_table(spark, sf_dir, "labels"))
    return scored.where("score >= 0.5").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of documents, and drop documents that are mostly such text."""
    return remove_passages(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a marker."""
    return redact_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training stream: documents repeated or thinned out to the weights of their sources."""
    return mix_sources(docs, most_repeats=1.25)


STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", drop_near_copies),
    ("benchmark", remove_benchmark_passages),
    ("secrets", mask_secrets),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the training stream."""
    docs = read_table(spark, sf_dir, "documents")
    folder = os.path.join(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
