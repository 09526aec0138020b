"""Near-duplicate groups against a comparison of all pairs of made-up texts."""

from __future__ import annotations

import random

import pytest

from flowmetrics.llm import minhash_dedup
from flowmetrics.llm.components import connected_components
from flowmetrics.llm.minhash_dedup import near_duplicates


def groups_directly(rows, percent, width):
    sets, parent = {}, {}
    for doc, text in rows:
        words = (text or "").encode().lower().split()
        count = max(1, len(words) - width + 1) if words else 0
        sets[doc] = {tuple(words[i : i + width]) for i in range(count)}
        parent[doc] = doc

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return sorted((d, len(sets[d]), root(d), root(d) == d) for d in ids)


def made_up_texts(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows = [(0, None), (1, ""), (2, "Two words"), (3, "two WORDS"), (4, " \t ")]
    for length in (8, 30, 75, 150, 600):
        base = rng.choices(vocabulary, k=length)
        for _ in range(45):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 4, 6]) * max(1, length // 150)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows) + 10, " ".join(words[rng.choice([0, 0, 1]) :])))
    phrase = " ".join(vocabulary[:12])
    rows += [(len(rows) + 10 + i, phrase + " " + " ".join(rng.choices(vocabulary, k=6))) for i in range(40)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("percent", [85, 60])
def test_groups_equal_those_of_all_pairs(spark, percent):
    rows = made_up_texts(percent)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent)
    assert sorted(map(tuple, got.collect())) == groups_directly(rows, percent, 5)


@pytest.mark.parametrize("tile", [512, 20])
def test_copies_that_drifted_apart(spark, monkeypatch, tile):
    """Copies with several words changed each: few are alike, all share most shingles."""
    monkeypatch.setattr(minhash_dedup, "_TILE_DOCS", tile)
    rng = random.Random(tile)
    base, rows = [f"w{i}" for i in range(150)], []
    for i in range(260):
        words = list(base)
        for place in rng.sample(range(150), rng.choice([2, 2, 2, 3])):
            words[place] = rng.choice(["x", "y", f"own{i}"])
        rows.append((i, " ".join(words)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 80)
    assert sorted(map(tuple, got.collect())) == groups_directly(rows, 80, 5)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (9, "A b c d e f")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == [(5, 2, 5, True), (5, 2, 5, True), (9, 2, 5, False), (None, 2, None, True)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(3, 200)] + [(500, 400), (7, 7)], "a long, b long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 3 for i in range(4, 201)}, 500: 400}
