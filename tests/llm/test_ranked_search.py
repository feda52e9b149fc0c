"""Ranked search equals scoring every document in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerloom.llm import ranked_search
from ledgerloom.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DOCS, ITEMS = "doc_id long, text string, n long, score long", "item_id long, text string, term string"


def plain_ranks(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    split = lambda text: TERM.findall((text or "").translate(str.maketrans(UPPER, UPPER.lower())))
    counted = [(d[0], Counter(split(d[1]))) for d in docs if d[0] is not None and split(d[1])]
    length, rows = sum(sum(c.values()) for _, c in counted), []
    for item in {i[0] for i in items if i[0] is not None}:
        asked, scores = {t for i in items if i[0] == item for t in split(i[1])}, []
        for doc, counts in counted:
            m, score = 100 - 50 + 50 * sum(counts.values()) * len(counted) // length, 0
            for term in asked & counts.keys():
                df = sum(term in c for _, c in counted)
                w = math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * df + 1)))
                score += w * (10**9 * counts[term] // (1000 * counts[term] + 20 * m))
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def found_ranks(spark, docs, items, k) -> list[tuple]:
    found = rank_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), k)
    return sorted(tuple(r) for r in found.collect())


@pytest.fixture(scope="module")
def rows():
    """Invented texts of few words, with ties, copies, nulls, odd characters and one long text."""
    pick = random.Random(8)
    words = ["tax", "Tax", "GST", "gst", "Äpfel", "äpfel", "naïve", "😀", "x1", "1", "rare", *[f"w{i}" for i in range(40)]]
    text = lambda n: pick.choice([" ", "-", "\n", "\x7f"]).join(pick.choices(words, range(len(words), 0, -1), k=n))
    docs = [(i + 2**61, text(pick.randint(1, 60)), None, 1) for i in range(300)]
    docs += [(i, docs[7][1], None, None) for i in range(30)] + [(3, docs[7][1], None, None)]
    docs += [(900, None, 1, 1), (901, "", 1, 1), (902, " .,", 1, 1), (None, "tax rare", 1, 1), (903, text(30_000), 1, 1)]
    items = [(i, text(12), "tax") for i in range(25)] + [(3, "rare", None), (50, None, None), (51, "unknown", None), (None, "tax", None)]
    return docs, items


@pytest.mark.parametrize("sizes", [{}, {"SENT_TERMS": 0, "GRID_POINTS": 700, "GRID_QUERIES": 5, "SLICE_BYTES": 500, "TOGETHER": 3}])
def test_equals_scoring_every_document(spark, monkeypatch, rows, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(ranked_search, name, value)
    assert found_ranks(spark, *rows, 20) == plain_ranks(*rows, 20)


def test_empty_tables(spark, rows):
    docs, items = rows
    assert found_ranks(spark, [], items, 5) == [] == found_ranks(spark, docs, [], 5)
