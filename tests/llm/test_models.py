"""Text classifiers: held-out accuracy on small made-up corpora, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerloom.llm.codepoints import Words
from ledgerloom.llm.language import _label, identify_language, marginals
from ledgerloom.llm.quality import score_quality
from ledgerloom.llm.toxicity import score_toxicity

ODD = [(9001, None), (9002, ""), (9003, " \n "), (9004, "x" * 200_000), (9001, None)]
SYLLABLES = {"aa": ["ka", "to", "mi", "re", "su"], "bb": ["schl", "ung", "eit", "ber", "gra"]}


def prose(draw, n=40, language="aa"):
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4))) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_toxic_words_and_their_misspellings(spark):
    draw = random.Random(1)
    rows, labels = [], []
    for i in range(300):
        words = prose(draw, 60).split()
        if i % 3 == 0:
            words[draw.randrange(60)] = draw.choice(["wretchedfool", "wretchedfools", "vilewretched"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 3 == 0)))
    asked = [(1000, prose(draw, 300) + " wretchedfoool " + prose(draw, 300)), (1001, prose(draw, 600)), *ODD]
    found = score_toxicity(frame(spark, asked), frame(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int"))
    score = {r.doc_id: r.score for r in found.collect()}
    assert found.count() == len(asked) and all(0 <= s <= 1 for s in score.values())
    assert score[1000] >= 0.7 and score[1001] < 0.7 and score[9002] < 0.7


def test_quality_by_passages(spark):
    draw = random.Random(2)
    junk = lambda n: " ".join(["BUY!!"] * n)
    rows = [(i, prose(draw, 80) + (" " + junk(80) if i % 2 else "")) for i in range(200)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int")
    asked = [(1000, prose(draw, 200)), (1001, prose(draw, 100) + junk(100)), *ODD]
    score = {r.doc_id: r.score for r in score_quality(frame(spark, asked), frame(spark, rows), labels).collect()}
    assert score[1000] > 0.5 > score[1001] and all(0 <= s <= 1 for s in score.values())
    assert score_quality(frame(spark, asked), frame(spark, rows), labels.limit(0)).first().score == 0.5


def test_language_of_mixed_texts(spark):
    draw = random.Random(3)
    rows = [(i, prose(draw, 30, lang), lang) for i in range(120) for lang in ["aa" if i % 2 else "bb"]] + [(500, "x", None)]
    examples = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = [(1, prose(draw, 20, "aa") + " " + prose(draw, 60, "bb")), (2, prose(draw, 5, "aa")), (3, "12 34"), *ODD]
    found = {r.doc_id: r for r in identify_language(frame(spark, asked), examples).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 9001, 9002, 9003)] == ["bb", "aa", "und", "und", "und", "und"]
    assert found[1].score == pytest.approx(0.75, abs=0.1)
    runs = found[1].lang_runs
    assert [r.lang for r in runs] == ["aa", "bb"] and runs[0].start == 0 and runs[1].end == len(found[1].text)
    assert abs(found[1].text[:runs[1].start].count(" ") - 20) <= 1
    assert all(not found[i].lang_runs for i in (3, 9001, 9002, 9003)) and len(found[2].lang_runs) == 1


def test_languages_with_long_texts_only(spark):
    draw = random.Random(4)
    rows = [(i, prose(draw, 900, lang), lang) for i in range(40) for lang in ["aa" if i % 2 else "bb"]]
    examples = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert min(len(text) for _, text, _ in rows) > 3_000
    asked = [(1, prose(draw, 20, "aa")), (2, prose(draw, 20, "bb"))]
    found = {r.doc_id: r.lang_pred for r in identify_language(frame(spark, asked), examples).collect()}
    assert found == {1: "aa", 2: "bb"}


def test_forward_backward_equals_enumeration():
    draw = np.random.default_rng(5)
    emission, transition = draw.normal(size=(1, 4, 2)), draw.normal(size=(2, 2))
    expected, total = np.zeros((4, 2)), 0.0
    for path in np.ndindex(2, 2, 2, 2):
        weight = np.exp(sum(emission[0, i, s] for i, s in enumerate(path)) + sum(transition[a, b] for a, b in zip(path, path[1:])))
        total += weight
        for i, s in enumerate(path):
            expected[i, s] += weight
    found, pairs = marginals(emission, np.ones((1, 4), bool), transition)
    assert np.allclose(found[0], expected / total) and np.isclose(pairs.sum(), 3)


@pytest.mark.parametrize("lengths", [[1, 200, 64, 65, 3], [129]])
def test_long_texts_equal_one_whole_chain(lengths):
    draw = np.random.default_rng(6)
    transition = draw.normal(size=(3, 3))
    emission = [draw.normal(size=(n, 3)) for n in lengths]
    found = _label(np.concatenate(emission), np.repeat(np.arange(len(lengths)), lengths), transition)
    whole = [marginals(e[None], np.ones((1, len(e)), bool), transition, pairs=False)[0][0] for e in emission]
    assert np.allclose(found, np.concatenate(whole))


def test_places_count_characters_of_the_original(spark):
    words = Words(["\u0130ki  \U0001F600 x", None, "", "ab c"])
    places = list(zip(words.text, words.start - words.origin[words.text], words.end - words.origin[words.text]))
    assert [tuple(map(int, p)) for p in places] == [(0, 0, 3), (0, 5, 6), (0, 7, 8), (3, 0, 2), (3, 3, 4)]


def test_other_columns_pass_unchanged_and_texts_do_not_affect_each_other(spark):
    draw = random.Random(6)
    rows = [(i, prose(draw, 60) if i % 2 else " ".join(["BUY!!"] * 60)) for i in range(60)]
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(60)], "doc_id long, quality int, toxic int")
    large, same = 2**60 + 1, "\n\n " + prose(draw, 50)
    asked = [(large, same, None, [1]), (None, "\n" * 3_000 + " x", 2**62 + 1, None), (large + 1, same, 1, [None]), (1, "", None, None),
             (2, same, None, []), (3, None, None, None), (4, "   ", None, None), (5, same, None, None)]
    docs = spark.createDataFrame(asked, "doc_id long, text string, other long, list array<int>").coalesce(1)
    for scorer in (score_quality, score_toxicity):
        found = scorer(docs, frame(spark, rows), labels).collect()
        assert [(r.doc_id, r.text, r.other, r.list) for r in found] == asked
        assert len({r.score for r in found if r.text == same}) == 1
        alone = scorer(docs.where("doc_id = 5"), frame(spark, rows), labels).first().score
        assert alone == pytest.approx(found[-1].score, abs=1e-12)
        assert scorer(docs.limit(0), frame(spark, rows), labels).count() == 0
