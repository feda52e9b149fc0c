"""Document quality by attention over passages.

A document is a bag of passages. Each passage is encoded by the mix of its characters and
by how often its words repeat; gated attention weighs the passages, and a logistic layer
scores their weighted sum. Only whole documents carry labels: which passages matter is
learned from these.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.codepoints import slices
from ledgerloom.llm.training import Adam, fold, labelled_sample, score_texts, sigmoid
from ledgerloom.session import read_table

PASSAGE_WORDS = 40
#: Characters that have a class of their own; each row shares one class.
CHARACTER_CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " \t", "\n\r",
                     ".,;:?'\"()-", "!", "|", "*#$%&@^~", "<>[]{}=_/\\+`"]
_CLASS = np.full(256, len(CHARACTER_CLASSES), np.int64)
for _number, _members in enumerate(CHARACTER_CLASSES):
    _CLASS[[ord(c) for c in _members]] = _number
N_CLASSES = len(CHARACTER_CLASSES) + 1
N_FEATURES = N_CLASSES + 4


def encode(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """``(features, owner)``: a row for each passage and the text it is from.

    An empty or null text is one passage of zeros.
    """
    joined = "\n".join((t or "").replace("\n", "\r") for t in texts)
    chars = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    kind = _CLASS[np.minimum(chars, 255)]
    text = np.cumsum(chars == 10) - (chars == 10)
    blank = (kind == 3) | (kind == 4)
    start = np.flatnonzero(~blank & np.append(True, blank[:-1])) if len(chars) else np.zeros(0, int)
    owner = text[start]
    place = np.arange(len(start)) - np.searchsorted(owner, owner)
    first = place % PASSAGE_WORDS == 0
    passage = np.cumsum(first) - 1
    n = int(first.sum())
    features = np.zeros((n, N_FEATURES))
    if n:
        # What stands before the first word of a text goes with its first passage. Line breaks between
        # texts, and texts without words, count for none.
        of_char = np.cumsum(np.bincount(start[first], minlength=len(chars))) - 1
        owns = lambda passage: (passage >= 0) & (passage < n) & (owner[first][np.clip(passage, 0, n - 1)] == text)
        of_char = np.where(owns(of_char), of_char, of_char + 1)
        inside = owns(of_char) & (chars != 10)
        counts = np.bincount(of_char[inside] * N_CLASSES + kind[inside], minlength=n * N_CLASSES).reshape(n, N_CLASSES)
        total = counts.sum(1)
        features[:, :N_CLASSES] = np.sqrt(counts / total[:, None])
        mixed = (chars.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
        word = np.add.reduceat(np.where(blank, 0, mixed * mixed).astype(np.uint64), start) >> np.uint64(1)
        words = np.bincount(passage, minlength=n)
        order = np.lexsort((word, passage))
        new = np.append(True, (np.diff(passage[order]) != 0) | (np.diff(word[order].astype(np.int64)) != 0))
        features[:, N_CLASSES] = np.bincount(passage[order], new, n) / words
        same = np.append(False, word[1:] == word[:-1]) & ~first
        features[:, N_CLASSES + 1] = np.bincount(passage, same, n) / words
        features[:, N_CLASSES + 2] = np.log(total / words) / 4
        features[:, N_CLASSES + 3] = np.minimum(words, PASSAGE_WORDS) / PASSAGE_WORDS
    without = np.setdiff1d(np.arange(len(texts)), owner)
    owners = np.append(owner[first], without)
    order = np.argsort(owners, kind="stable")
    return np.vstack([features, np.zeros((len(without), N_FEATURES))])[order], owners[order]


def _forward(model: list[np.ndarray], x: np.ndarray, starts: np.ndarray, owner: np.ndarray) -> tuple:
    embed, value, gate, weigh, out = model
    e = np.tanh(np.column_stack([x, np.ones(len(x))]) @ embed)
    t, g = np.tanh(e @ value), sigmoid(e @ gate)
    s = (t * g) @ weigh
    a = np.exp(s - np.maximum.reduceat(s, starts)[owner])
    a /= np.add.reduceat(a, starts)[owner]
    z = np.add.reduceat(a[:, None] * e, starts)
    return e, t, g, a, z, z @ out[:-1] + out[-1]


def fit(texts: list[str], good: np.ndarray, width: int = 12, steps: int = 150, seed: int = 5) -> list[np.ndarray]:
    """Train embedding, attention and output layers together on whole documents."""
    # Encoded piece by piece: only the features of the whole sample are held at once.
    pieces = [(begin, *encode(texts[begin:end])) for begin, end in slices(pd.Series(texts))]
    x = np.concatenate([features for _, features, _ in pieces])
    owner = np.concatenate([begin + owners for begin, _, owners in pieces])
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    good = np.asarray(good, float)
    random = np.random.default_rng(seed)
    shapes = [(N_FEATURES + 1, width), (width, width), (width, width), (width,), (width + 1,)]
    model = [random.normal(0, 0.4, shape) for shape in shapes]
    embed, value, gate, weigh, out = model
    adam = Adam(model, 0.03)
    for _ in range(steps):
        e, t, g, a, z, y = _forward(model, x, starts, owner)
        dy = (sigmoid(y) - good) / len(good)
        dz = (dy[:, None] * out[:-1])[owner]
        da = (dz * e).sum(1)
        ds = a * (da - np.add.reduceat(a * da, starts)[owner])
        dt = ds[:, None] * weigh * g * (1 - t * t)
        dg = ds[:, None] * weigh * t * g * (1 - g)
        de = (a[:, None] * dz + dt @ value.T + dg @ gate.T) * (1 - e * e)
        gradients = [np.column_stack([x, np.ones(len(x))]).T @ de, e.T @ dt, e.T @ dg, (t * g).T @ ds,
                     np.append(z.T @ dy, dy.sum())]
        adam.step([d + 1e-4 * p for d, p in zip(gradients, model)])
    return model


def score(model: list[np.ndarray], texts: list[str | None]) -> np.ndarray:
    x, owner = encode(texts)
    return sigmoid(_forward(model, x, np.flatnonzero(np.diff(owner, prepend=-1)), owner)[-1])


def score_quality(docs: DataFrame, examples: DataFrame, labels: DataFrame, per_class: int = 2_000) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to ``docs``, by a model fitted on ``examples``.

    ``labels.quality`` marks good documents with 1; ``per_class`` bounds the sample that is
    trained on. Null and empty texts are scored as an empty passage. Without labelled examples
    of both classes every score is 0.5. Repeated rows score alike; other columns stay, one
    called ``score`` is replaced.
    """
    sample = labelled_sample(examples, labels, "quality", [0, 1], per_class)
    if sample["label"].nunique() < 2:
        return docs.withColumn("score", F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(fit(sample["text"].tolist(), sample["label"].to_numpy()))
    return score_texts(docs, lambda texts: {"score": score(shared.value, texts)}, "score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; labels of one fold in three are held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 3) != 1)
    scored = score_quality(docs, docs, labels)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
