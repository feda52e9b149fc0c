"""Labelled samples of bounded size, and scoring of whole tables with a fitted model."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm.codepoints import slices


def fold(key: str, folds: int) -> Column:
    """A fixed fold for each row: the CRC-32 of the key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, classes: list, per_class: int,
                    key: str = "doc_id", text: str = "text", most_chars: int = 20_000) -> pd.DataFrame:
    """``text`` and ``label`` of up to ``per_class`` documents of each class, in a fixed order.

    Only the sample comes to the driver: at most ``len(classes) * per_class * most_chars``
    characters. Documents of up to ``most_chars`` characters are taken first. Where a class has too
    few of them, a passage of that length stands for a longer document, from anywhere in it.
    """
    long = F.length(text) > most_chars
    sized = docs.where(F.length(text) > 0).select(key, long.alias("long"))
    sized = labels.select(key, F.col(label).alias("label")).where(F.col("label").isin(classes)).join(
        sized, key).distinct().checkpoint()
    chosen = None
    for value in classes:
        part = sized.where(F.col("label") == F.lit(value)).orderBy("long", F.xxhash64(key), key).limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    start = F.pmod(F.xxhash64(key), F.length(text) - most_chars + 1).cast("int") + 1
    passage = F.when(long, F.substring(text, start, F.lit(most_chars))).otherwise(F.col(text))
    texts = docs.where(F.length(text) > 0).select(key, long.alias("long"), passage.alias("text"))
    sample = texts.join(F.broadcast(chosen), [key, "long"]).drop("long").toPandas()
    return sample.sort_values([key, "text"]).reset_index(drop=True)


def score_texts(docs: DataFrame, score: Callable[[list[str | None]], dict[str, np.ndarray | pa.Array]], schema: str,
                text: str = "text") -> DataFrame:
    """Add the columns of ``schema`` that ``score`` computes from a list of texts.

    Rows stay in their partition, and their other columns pass through as they are. Long batches are
    scored in slices of about a million characters, so that memory depends on the longest text and not
    on the batch.
    """
    names = StructType.fromDDL(schema).names
    own = [f for f in docs.schema.fields if f.name not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pd.Series(batch.column(len(own)).to_pylist(), dtype=object)
            for begin, end in slices(texts):
                scored = score(texts.iloc[begin:end].tolist())
                kept = batch.slice(begin, end - begin).columns[:len(own)]
                new = [c if isinstance(c, pa.Array) else pa.array(c) for c in (scored[name] for name in names)]
                yield pa.RecordBatch.from_arrays([*kept, *new], [*batch.schema.names[:len(own)], *names])

    types = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in own)
    return docs.select(*[f"`{f.name}`" for f in own], F.col(text).alias("_scored_text")).mapInArrow(run, types + schema)


class Adam:
    """Gradient steps for a list of arrays, changed in place."""

    def __init__(self, arrays: list[np.ndarray], rate: float):
        self.arrays, self.rate, self.step_no = arrays, rate, 0
        self.mean = [np.zeros_like(a) for a in arrays]
        self.square = [np.zeros_like(a) for a in arrays]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.step_no += 1
        for a, g, m, s in zip(self.arrays, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            a -= self.rate * (m / (1 - 0.9 ** self.step_no)) / (np.sqrt(s / (1 - 0.999 ** self.step_no)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
