"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups, shingles, tree_join


def brute_force(rows, percent=75):
    sets = []
    for _, text in rows:
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split(" ")
        words = [w for w in words if w]
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))


def test_groups_equal_brute_force(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        base = draw.choices(words, k=draw.randint(6, 120))
        for _ in range(draw.randint(1, 12)):
            copy = [draw.choice(words) if draw.random() < 0.02 else w for w in base]
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, ""), (902, "  "), (903, "One two"), (904, "one  TWO"), (905, "É x"), (906, "é x"),
             (3, rows[3][1]), (907, "same " * 300), (908, "same " * 900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for exact in (False, True):
        assert sorted(map(tuple, near_duplicate_groups(docs, exact=exact).collect())) == brute_force(rows)


def test_copies_with_much_text_of_their_own_join_a_large_group(spark):
    draw = random.Random(12)
    words = [f"w{i}" for i in range(5_000)]
    base = draw.choices(words, k=120)
    group = [" ".join(base)]
    for i in range(100):
        group.append(" ".join(base[:i] + [f"changed{i}"] + base[i + 1:]))
    longer = [" ".join(base + draw.choices(words, k=36)) for _ in range(2_000)]
    hashes, ends = shingles(group[:1] + longer)
    known, *sets = np.split(hashes, ends[:-1])
    # Half of the smallest hashes of these copies belong to the text that they add.
    hard = [text for text, own in zip(longer, sets) if (~np.isin(own[:24], known)).sum() >= 12]
    assert len(hard) >= 3
    docs = spark.createDataFrame(list(enumerate(group + hard)), "doc_id long, text string")
    assert {r.component_id for r in near_duplicate_groups(docs).collect()} == {0}


def test_one_of_each_group_stays(spark):
    text = "the quick brown fox jumps over the lazy dog"
    rows = [(1, text, "a"), (2, text.upper(), "b"), (2, text, "b"), (3, None, "c"), (4, "other words", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    assert sorted(map(tuple, keep_one_of_each_group(docs).collect()), key=str) == sorted([rows[0], rows[3], rows[4]], key=str)
    assert keep_one_of_each_group(docs.limit(0)).count() == 0


def test_null_and_shared_keys_lose_no_text(spark):
    texts = ["one two three four five six", "seven eight nine ten eleven twelve", "a lone text"]
    rows = [(None, texts[0], 1), (None, texts[1], 2), (7, texts[1], 3), (7, texts[2], 4), (None, None, 5), (None, "", 6), (7, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row int")
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r._row for r in kept.collect()) == [1, 3, 4, 5, 6, 7]


def test_tree_misses_no_pair_within_its_bound():
    draw = np.random.default_rng(1)
    points = np.repeat(draw.poisson(3, (30, 256)), 4, axis=0) + draw.poisson(0.1, (120, 256))
    sizes, component = points.sum(1), np.arange(120)
    found = {tuple(sorted(p)) for p in zip(*tree_join(points, sizes, component, 75))}
    shared = np.minimum(points[:, None], points[None]).sum(-1)
    expected = {(i, j) for i in range(120) for j in range(i + 1, 120)
                if 175 * shared[i, j] >= 75 * (sizes[i] + sizes[j])}
    assert found == expected and len(expected) >= 180


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 102), (102, 101)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}
