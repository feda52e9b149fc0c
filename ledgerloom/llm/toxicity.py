"""Toxicity scores from subword embeddings.

Every character n-gram has a vector. A passage, a few words long, is the average of the
vectors of its words, each the average of its n-grams, and a linear softmax turns that
average into a probability. Vectors and softmax are trained together in numpy. Misspelt
and inflected words share most of their n-grams with the words seen in training. A
document is as toxic as its most toxic passage, so one insult counts in a long text too.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.codepoints import Words, slices
from ledgerloom.llm.training import Adam, fold, labelled_sample, score_texts, sigmoid
from ledgerloom.session import read_table

ORDERS = (3, 4, 5)
BUCKETS = 1 << 16
PASSAGE_WORDS = 3


def _passages(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The passage of each word, and the text of each passage."""
    place = np.arange(len(words.text)) - np.searchsorted(words.text, words.text)
    new = (place % size) == 0
    return np.cumsum(new) - 1, words.text[new]


def fit(texts: list[str], toxic: np.ndarray, dimensions: int = 8, steps: int = 60, decay: float = 1e-4,
        seed: int = 7) -> dict[str, np.ndarray | float]:
    """Train on whole documents; returns one score for each n-gram bucket, and the bias.

    The softmax is linear in the average, so an n-gram's vector and the softmax weights fold
    into one number once training is over. Early steps learn from every passage of a document,
    later ones from its most toxic passage.
    """
    # Taken piece by piece, as the n-grams are all that training needs.
    gram, length, owner = [], [], []
    for begin, end in slices(pd.Series(texts)):
        words = Words(texts[begin:end])
        passage, text = _passages(words, PASSAGE_WORDS)
        grams, places = zip(*[words.grams(n, BUCKETS) for n in ORDERS])
        place = passage[np.concatenate(places)]
        found = np.concatenate([(g + k * BUCKETS).astype(np.int32) for k, g in enumerate(grams)])
        gram.append(found[np.argsort(place, kind="stable")])
        length.append(np.bincount(place, minlength=len(text)))
        owner.append(begin + text)
    gram, owner = np.concatenate(gram), np.concatenate(owner)
    first = np.append(0, np.cumsum(np.concatenate(length)))
    toxic = np.asarray(toxic, float)
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.05, (len(ORDERS) * BUCKETS, dimensions))
    weights, bias = random.normal(0, 1, dimensions), np.full(1, -1.0)
    adam = Adam([vectors, weights, bias], 0.05)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    for step in range(steps):
        flat = (vectors @ weights).astype(np.float32)
        total = np.add.reduceat(flat[gram], first[:-1])
        score = total / np.maximum(np.diff(first), 1) + bias
        if step < 5:
            chosen = np.arange(len(owner))
            weight = 1 / np.bincount(owner, minlength=len(texts))[owner]
        else:
            top = np.maximum.reduceat(score, starts)
            chosen = np.flatnonzero(score >= np.repeat(top, np.diff(np.append(starts, len(owner)))) -
                                    np.where(toxic[owner] > 0, 0.0, 1.0))
            weight = 1 / np.bincount(owner[chosen], minlength=len(texts))[owner[chosen]]
        error = (sigmoid(score[chosen]) - toxic[owner[chosen]]) * weight / len(texts)
        push = np.zeros(len(vectors))
        for part, wrong in zip(np.array_split(chosen, 16), np.array_split(error, 16)):
            length = first[part + 1] - first[part]
            at = np.repeat(first[part] - (np.cumsum(length) - length), length) + np.arange(length.sum())
            push += np.bincount(gram[at], np.repeat(wrong / length, length), len(vectors))
        adam.step([push[:, None] * weights + decay * vectors / len(ORDERS) / 100, push @ vectors, np.array([error.sum()])])
    return {"grams": vectors @ weights, "bias": float(bias[0])}


def score(model: dict, texts: list[str | None]) -> np.ndarray:
    """The probability of each text's most toxic passage; that of no evidence for texts without words."""
    words = Words(texts)
    result = np.full(len(texts), model["bias"])
    if len(words.text):
        passage, owner = _passages(words, PASSAGE_WORDS)
        total, number = np.zeros(len(owner)), np.zeros(len(owner))
        for k, n in enumerate(ORDERS):
            gram, word = words.grams(n, BUCKETS)
            total += np.bincount(passage[word], model["grams"][gram + k * BUCKETS], len(owner))
            number += np.bincount(passage[word], minlength=len(owner))
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        result[owner[starts]] = np.maximum.reduceat(total / np.maximum(number, 1) + model["bias"], starts)
    return sigmoid(result)


def score_toxicity(docs: DataFrame, examples: DataFrame, labels: DataFrame, per_class: int = 1_500) -> DataFrame:
    """Add ``score`` (0 to 1) to ``docs``, by a model fitted on ``examples`` with ``labels.toxic``.

    ``per_class`` bounds the sample that is trained on; of texts of over 6,000 characters it
    holds passages, if shorter ones are too few. Null and empty texts get the score of
    no evidence. Without labelled examples of both classes every score is that of the prior.
    Repeated rows score alike; other columns stay, one called ``score`` is replaced.
    """
    sample = labelled_sample(examples, labels, "toxic", [0, 1], per_class, most_chars=6_000)
    model = {"grams": np.zeros(len(ORDERS) * BUCKETS), "bias": -3.0}
    if sample["label"].nunique() == 2:
        model = fit(sample["text"].tolist(), sample["label"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return score_texts(docs, lambda texts: {"score": score(shared.value, texts)}, "score double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; labels of one fold in three are held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 3) != 1)
    scored = score_toxicity(docs, docs, labels)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
