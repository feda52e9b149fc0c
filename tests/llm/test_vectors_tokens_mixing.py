"""Vector search, token attribution and source mixing against plain computations."""

from __future__ import annotations

import base64
import os

import numpy as np
import pytest
import tiktoken

from ledgerloom.llm.mixing import find_exponent, mix_sources
from ledgerloom.llm.neighbours import search
from ledgerloom.llm.token_counts import SPLIT, attribute, count_tokens


def test_recall_against_brute_force(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(3_000, 16)) * draw.uniform(0.5, 2, (3_000, 1))
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    odd = [(5_000, None), (5_001, [0.0] * 16), (5_002, [1.0, None] * 8), (5_003, [float("nan")] * 16),
           (5_004, [float("inf")] * 16), rows[7]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, v array<double>")
    found = search(vectors, vectors.where("vec_id % 100 = 0"), "vec_id", "v", k=10).toPandas()
    assert set(found["query_id"]) == set(range(0, 3_000, 100)) and set(found["vec_id"]) <= set(range(3_000))
    hits = 0
    for query, part in found.sort_values("rank").groupby("query_id"):
        score = x @ x[query]
        score[query] = -np.inf
        hits += len(set(np.argsort(-score)[:10]) & set(part["vec_id"]))
        assert np.allclose(part["score"], score[part["vec_id"]]) and list(part["rank"]) == list(range(1, 11))
    assert hits >= 0.9 * len(found)


def test_equal_vectors_rank_by_key(spark):
    vectors = spark.createDataFrame([(i, [1.0, 2.0]) for i in (4, 2, 9, 7)], "vec_id long, v array<double>")
    found = search(vectors, vectors.where("vec_id = 4"), "vec_id", "v", k=20).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [2, 7, 9]
    assert search(vectors.limit(0), vectors.limit(0), "vec_id", "v").count() == 0


@pytest.mark.parametrize("rule, expected", [("first", [2, 1, 1]), ("largest", [1, 2, 1]), ("split", [1.25, 1.75, 1])])
def test_tokens_that_cross_a_boundary(rule, expected):
    # Tokens cover bytes 0-2, 3-6, 7-8 and 9-10; sections end after bytes 4, 9 and 11.
    lengths, ends = np.array([3, 4, 2, 2]), np.array([4, 9, 11])
    assert attribute(lengths, ends, rule).tolist() == expected


def test_sections_add_up_to_the_whole(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(1, "Häuser am See.\n\nEnd \U0001F600"), (2, None), (3, ""), (4, "a\n")],
                                 "doc_id long, text string")
    found = count_tokens(docs, vocabulary).orderBy("doc_id", "section").collect()
    assert [(r.doc_id, r.start, r.end) for r in found] == [(1, 0, 15), (1, 15, 16), (1, 16, 21), (2, 0, 0), (3, 0, 0), (4, 0, 2)]
    whole = count_tokens(docs, vocabulary, separator="\0").where("doc_id = 1").first().n_tokens
    assert sum(r.n_tokens for r in found if r.doc_id == 1) == whole > 5


def test_exponent_meets_its_target(spark):
    sources = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "s string, tokens long")
    share = np.array([0.9, 0.09, 0.01])
    weights = lambda a: share ** a / (share ** a).sum()
    mixed = weights(find_exponent(sources, 1000, entropy=0.8))
    assert -(mixed * np.log(mixed)).sum() == pytest.approx(0.8, abs=1e-4)
    assert (weights(find_exponent(sources, 1000, most_repeats=3.0)) / share).max() == pytest.approx(3.0, abs=1e-3)
    assert find_exponent(sources, 5000, most_repeats=3.0) == 1.0


def test_stream_keeps_to_its_budget(spark):
    rows = [(i, "x" * 40, "big" if i < 3_000 else "small" if i < 3_300 else None, "p") for i in range(3_320)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, extra string")
    stream = mix_sources(docs, most_repeats=2.5).toPandas()
    assert not stream.duplicated(["doc_id", "epoch"]).any() and stream["n_tokens"].sum() <= 33_200
    for source, part in stream.groupby(stream["source"].fillna("")):
        budget = part["weight"].iloc[0] * 33_200
        assert budget - 10 <= part["n_tokens"].sum() <= budget + 1e-6
        assert part.groupby("doc_id").size().max() <= 3
    assert mix_sources(docs.limit(0)).count() == 0


def test_columns_called_like_the_plan_stay(spark):
    names = ["blocks", "whole", "left", "_s", "_row", "_key", "_block"]
    rows = [(i, None if i % 3 else "x" * 40, "ab"[i % 2], *range(i, i + len(names))) for i in range(40)]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names))
    stream = mix_sources(docs, most_repeats=1.0)
    assert stream.columns == [*docs.columns, "n_tokens", "weight", "epoch", "block", "position"]
    assert {tuple(r)[:len(docs.columns)] for r in stream.collect()} <= set(rows) and stream.count() > 60


@pytest.mark.parametrize("blank", [" ", "\n", "\t", "\r\n", " \n", " "])
def test_long_white_space_gives_the_same_tokens(spark, blank):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = ["a" + blank * n + end for n in (2_100, 4_097, 9_001) for end in ("", "b", " b")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    with open(vocabulary, encoding="ascii") as file:
        ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in file if line.strip())}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r.n_tokens for r in count_tokens(docs, vocabulary, separator="\0").collect()}
    assert found == {i: len(plain.encode_ordinary(t)) for i, t in enumerate(texts)}


def test_a_million_blanks_are_counted(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b")], "doc_id long, text string")
    assert count_tokens(docs, vocabulary).first().n_tokens > 1_000
