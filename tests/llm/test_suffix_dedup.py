"""Repeated byte removal against a direct search on small made-up texts."""

from __future__ import annotations

import random

import pytest

from flowmetrics.llm import hashing
from flowmetrics.llm.suffix_dedup import remove_repeated_bytes


def removed_directly(rows, window):
    seen, out = set(), []
    for doc, text in sorted((r for r in rows), key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - window + 1):
            piece = data[i : i + window]
            if piece in seen:
                gone[i : i + window] = [True] * window
            seen.add(piece)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans))
    return out


def made_up_texts(seed):
    rng = random.Random(seed)
    words = ["alpha", "béta", "gamma", "δ", "epsilon", "zeta", "a", "the", "\n", "日本"]
    passages = [" ".join(rng.choices(words, k=rng.randint(5, 60))) for _ in range(6)]
    rows = [(0, None), (1, ""), (2, "short"), (3, "a" * 700), (4, "ab" * 200)]
    for i in range(5, 60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(rng.choices(words, k=30)) for _ in range(4)]
        rows.append((i * 3, " ".join(parts)))
    return rows + [(1000 + i, rows[10][1]) for i in range(20)]


@pytest.mark.parametrize("window, segment", [(16, 1 << 17), (45, 1 << 17), (100, 1 << 17), (45, 50)])
def test_removes_what_a_direct_search_removes(spark, monkeypatch, window, segment):
    monkeypatch.setattr(hashing, "SEGMENT", segment)  # the last case cuts every text many times
    rows = made_up_texts(window)
    got = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"), window).select(
        "document.doc_id", "kept", "n_bytes", "n_removed", "n_spans").collect()
    assert sorted((r[0], bytes(r[1]), *r[2:]) for r in got) == removed_directly(rows, window)


def test_repeated_rows_missing_ids_and_clashing_columns(spark):
    text = "x".join(str(i) for i in range(100))
    rows = [(1, text, "k", 7), (1, text, "k", 7), (None, text, None, None), (2, text, "m", 8)]
    df = spark.createDataFrame(rows, "doc_id long, text string, kept string, doc int")
    got = remove_repeated_bytes(df).select("document.*", "n_removed")
    assert got.columns == ["doc_id", "kept", "doc", "n_removed"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, "k", 7, 0), (1, "k", 7, 0), (None, None, None, 0), (2, "m", 8, len(text))], key=str)


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
