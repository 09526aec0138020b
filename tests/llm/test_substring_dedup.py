"""Repeated passage removal against a direct count on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from flowmetrics.llm import hashing
from flowmetrics.llm.substring_dedup import remove_repeated_passages


def removed_directly(rows, window):
    words = {doc: (text or "").encode().split() for doc, text in rows}
    count = Counter(tuple(w[i : i + window]) for w in words.values() for i in range(len(w) - window + 1))
    out = []
    for doc, own in words.items():
        gone = set()
        for i in range(len(own) - window + 1):
            if count[tuple(own[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((doc, b" ".join(w for i, w in enumerate(own) if i not in gone).decode(), len(own), len(gone)))
    return sorted(out)


def made_up_texts(seed):
    rng = random.Random(seed)
    words = ["alpha", "Alpha", "béta x", "gamma", "δ", "zeta,", "a", "the", "日本"]
    passages = [" ".join(rng.choices(words, k=rng.randint(10, 60))) for _ in range(6)]
    rows = [(0, None), (1, ""), (2, "short"), (3, "a " * 90), (4, "a b\t" * 60)]
    for i in range(5, 60):
        parts = [rng.choice(passages) if rng.random() < 0.4 else "\n".join(rng.choices(words, k=30)) for _ in range(4)]
        rows.append((i * 3, " ".join(parts)))
    return rows + [(1000 + i, rows[10][1]) for i in range(20)]


@pytest.mark.parametrize("window, segment", [(5, 1 << 17), (12, 1 << 17), (35, 1 << 17), (12, 50)])
def test_removes_what_a_direct_count_removes(spark, monkeypatch, window, segment):
    monkeypatch.setattr(hashing, "SEGMENT", segment)  # the last case cuts every text many times
    rows = made_up_texts(window)
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), window).select(
        "document.doc_id", "kept", "n_words", "n_removed").collect()
    assert sorted(map(tuple, got)) == removed_directly(rows, window)


def test_repeated_rows_missing_ids_and_clashing_columns(spark):
    text = " ".join(str(i) for i in range(100))
    rows = [(1, text, "k", 7), (1, text, "k", 7), (None, text, None, None), (2, text[:150], "m", 8)]
    df = spark.createDataFrame(rows, "doc_id long, text string, kept string, doc int")
    got = remove_repeated_passages(df).select("document.*", "n_removed")
    shared = len(text[:150].split()) - 1
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, "k", 7, shared), (1, "k", 7, shared), (None, None, None, 0), (2, "m", 8, shared)], key=str)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
