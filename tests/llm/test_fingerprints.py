"""Fingerprint likeness against the generalised Jaccard similarity of made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from flowmetrics.llm.fingerprints import fingerprint_texts, likeness


def similarity(a, b):
    x, y = (Counter((t or "").lower().split()) for t in (a, b))
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def test_likeness_estimates_the_similarity(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(400):
        a = rng.choices(words, k=80)
        b = a[: rng.randint(0, 80)]
        rows.append((i, " ".join(a), " ".join(b + rng.choices(words, k=80 - len(b)))))
    df = fingerprint_texts(spark.createDataFrame(rows, "doc_id long, a string, b string"), {"a": "x", "b": "y"})
    got = {r.doc_id: r.near for r in df.select("doc_id", likeness("x", "y").alias("near")).collect()}
    errors = np.array([got[i] - similarity(a, b) for i, a, b in rows])
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.07


def test_replaces_a_column_of_the_new_name(spark):
    rows = [(1, "a b", "old", 5), (2, "a " * 400_000, None, 6)]
    got = fingerprint_texts(spark.createDataFrame(rows, "doc_id long, text string, print string, n int"), {"text": "print"})
    assert got.columns == ["doc_id", "n", "print"] and {len(r.print) for r in got.collect()} == {256}


def test_equal_missing_and_empty_texts(spark):
    rows = [(1, "A b a"), (1, "A b a"), (2, "a B\ta"), (3, None), (4, ""), (None, " ")]
    got = fingerprint_texts(spark.createDataFrame(rows, "doc_id long, text string"), {"text": "print"}).collect()
    prints = [r.print for r in got]
    assert prints[0] == prints[1] == prints[2] != prints[3] == prints[4] == prints[5] == "0" * 256
    assert fingerprint_texts(spark.createDataFrame([], "doc_id long, text string"), {"text": "print"}).count() == 0
