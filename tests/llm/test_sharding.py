"""Shards are even, keep equal texts together and number their rows without gaps."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest

from flowmetrics.llm import sharding
from flowmetrics.llm.sharding import best_fit_decreasing, pack_evenly, shard_documents


def test_best_fit_takes_the_tightest_shard():
    assert best_fit_decreasing([7, 6, 3, 3, 1], 10, 2) == [0, 1, 0, 1, 1]
    assert best_fit_decreasing([7, 6, 5], 10, 2) is None
    assert pack_evenly([90, 5, 5, 4, 4], 3) == [0, 1, 2, 1, 2]
    assert pack_evenly([], 3) == []


@pytest.mark.parametrize("large", [20_000, 30])  # the second packs most texts in bundles
def test_shards_of_a_table(spark, monkeypatch, large):
    monkeypatch.setattr(sharding, "LARGE", large)
    monkeypatch.setattr(sharding, "SLOT_ROWS", 20)
    rng = random.Random(3)
    rows = [(i, rng.choice(["a copy", "é" * 50]) if i % 9 == 0 else "x" * rng.randint(0, 400) + str(i)) for i in range(3000)]
    rows += [(4000, None), (4001, ""), (None, "no id"), (4002, "twice"), (4002, "twice")]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    sizes, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[r.text_crc32].add(r.shard)
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in got) == sorted(
        (str(i), len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows)
    assert set(sizes) == set(range(8)) and max(sizes.values()) < 1.01 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
