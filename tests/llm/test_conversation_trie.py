"""The trie of conversation prefixes equals one built turn by turn in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerloom.llm import conversation_trie
from ledgerloom.llm.conversation_trie import build_trie

SCHEMA = "conv_id long, turn long, role string, text string, name string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(rows: list[tuple], without_turns: list[int] = ()) -> list[tuple]:
    turns = defaultdict(list, {c: [] for c in without_turns})
    for conv, turn, role, text, _ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(set)
    members[()] = set()
    for conv, found in turns.items():
        path = tuple(t[2:] for t in sorted(found))
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv)
            if depth:
                children[path[:depth - 1]].add(path[:depth])
        ends[path].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] += sum(saved[c] for c in children[node])
    return sorted(((min(m, default=None), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n],
                    saved[n], hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
                   for n, m in members.items()), key=str)


def found_trie(spark, rows, without_turns=None) -> list[tuple]:
    extra = None if without_turns is None else spark.createDataFrame([(c,) for c in without_turns], "conv_id long")
    return sorted((tuple(r) for r in build_trie(spark.createDataFrame(rows, SCHEMA), extra).select(COLUMNS).collect()), key=str)


def made_up_chats(seed: int, longest: int) -> list[tuple]:
    """Invented chats of few words, so that many share an opening; some turns are null, tied or repeated."""
    pick = random.Random(seed)
    rows = []
    for conv in range(40):
        for turn in range(pick.randint(1, longest)):
            text = pick.choice(["yes", "no", "", None]) if pick.random() < 0.3 else "yes"
            rows.append((conv * 7_000 + 2**61, pick.choice([turn, turn, turn, None]) if conv % 5 == 0 else turn,
                         pick.choice(["user", None]) if conv % 7 == 0 else "user", text, "other"))
    return rows + rows[:5]


@pytest.mark.parametrize("piece", [1_024, 4])
def test_equals_a_plain_trie(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_trie, "PIECE", piece)
    rows = made_up_chats(piece, 21)
    assert found_trie(spark, rows, [5, 2**62]) == plain_trie(rows, [5, 2**62])


def test_copies_single_turns_and_missing_numbers(spark):
    rows = [(c, 0, "user", "hello 😀", None) for c in range(300)] + [(400, 0, None, None, None)]
    assert found_trie(spark, rows + [(None, 0, "user", "no number", None)]) == plain_trie(rows)


def test_no_conversations(spark):
    empty = hashlib.sha256(b"").hexdigest()
    assert found_trie(spark, []) == [(None, 0, None, 0, 0, 1, 0, empty)]
    assert found_trie(spark, [], [3]) == [(3, 0, None, 1, 0, 1, 0, hashlib.sha256(b"3").hexdigest())]
