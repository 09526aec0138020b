"""Linked vectors against all pairs, and the estimates' errors against their bounds."""

from __future__ import annotations

import numpy as np
import pytest

from flowmetrics.llm import embedding_dedup
from flowmetrics.llm.embedding_dedup import cosine_bounds, near_vectors, rotation


def groups_directly(ids, vectors, threshold):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (units @ units.T >= threshold) & ~np.eye(len(ids), dtype=bool)
    root = np.array(ids)
    for _ in ids:
        root = np.minimum(root, np.where(linked, root[None, :], 1 << 60).min(axis=1))
    return {i: (int(n), int(r), i == r) for i, n, r in zip(ids, linked.sum(axis=1), root)}


def made_up_vectors():
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((600, 32))
    for i in range(300):  # near copies and exact ones
        noise = rng.choice([0, 0.05, 0.1, 0.2])
        vectors[i] = vectors[500 + i % 7 * (i % 2)] + noise * rng.standard_normal(32)
    return vectors


@pytest.mark.parametrize("tile", [2000, 40])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(embedding_dedup, "TILE", tile)
    vectors = made_up_vectors()
    ids = [3 * i for i in range(len(vectors))]
    odd = [(-1, None), (-2, [0.0] * 32), (-3, [float("nan")] * 32), (-4, [None] * 32), (-5, [1.0]), (-6, [float("inf")] * 32)]
    rows = [(i, v.tolist()) for i, v in zip(ids, vectors)] + odd
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), recall=0.9999).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        **groups_directly(ids, vectors, 0.9), **{i: (0, i, True) for i, _ in odd}}


@pytest.mark.parametrize("dealt", [1, 64_000_000])
def test_many_buckets_lose_no_link(spark, monkeypatch, dealt):
    monkeypatch.setattr(embedding_dedup, "BUCKET", 60)
    monkeypatch.setattr(embedding_dedup, "DEALT", dealt)
    vectors = made_up_vectors().astype("float32")
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(rows).collect()}
    assert got == groups_directly(range(len(vectors)), vectors.astype(float), 0.9)


def test_each_length_has_links_of_its_own(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 1.0]), (4, [1.0, 0.0, 0.0]), (5, [3.0, 0.0, 0.0]), (6, [1.0] * 9)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 1, 4, True), (5, 1, 4, False),
                                       (6, 0, 6, True)]


def test_pairs_right_at_the_threshold_are_found(spark):
    rng = np.random.default_rng(5)
    left, other = rng.standard_normal((2, 1000, 32))
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    other -= (other * left).sum(axis=1, keepdims=True) * left
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosine = rng.uniform(0.9001, 0.91, (1000, 1))
    right = cosine * left + np.sqrt(1 - cosine**2) * other
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([left, right]))]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.9).collect()
    assert [r.vec_id for r in got if r.n_links != 1 or r.component_id != r.vec_id % 1000] == []


def test_bounds_hold_and_estimates_are_unbiased():
    rng = np.random.default_rng(2)
    units = rng.standard_normal((800, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    turned = units @ rotation(64, 1)
    estimate, error = cosine_bounds(turned, turned)
    off = (estimate - units @ units.T)[~np.eye(800, dtype=bool)]
    assert abs(off.mean()) < 0.005
    assert (np.abs(estimate - units @ units.T) <= error[:, None]).mean() > 0.999


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
