"""The weak-label classifier on made-up good and bad texts."""

from __future__ import annotations

import random

import numpy as np

from flowmetrics.llm.quality import HEURISTICS, fit_label_model, judge_quality


def made_up_texts():
    rng = random.Random(4)
    words = [a + b for a in ("ba", "lo", "mi", "tre", "su") for b in ("n", "ra", "li", "ton", "sk", "der")]
    prose = lambda n: " ".join(rng.choices(words, k=n)).capitalize() + "."
    rows = []
    for i in range(600):
        text = "\n".join(prose(rng.randint(6, 14)) for _ in range(6))
        kind = i % 8
        if kind == 0:
            text = text.replace(" ", "$$$ ")
        elif kind == 1:
            text = "You stupid idiot, " + text + " What a pathetic moron!"
        elif kind == 2:
            text = (text[:30] + "\n") * 30
        rows.append((i, text, kind > 2))
    return rows


def test_agrees_with_held_out_truth(spark):
    rows = made_up_texts()
    df = spark.createDataFrame(rows, "doc_id long, text string, fit boolean")
    got = {r.doc_id: r.kept for r in judge_quality(df, sample_rows=300).collect()}
    assert sum(got[i] == fit for i, _, fit in rows) >= 0.97 * len(rows)


def test_missing_texts_repeated_rows_and_empty_table(spark):
    rows = [(1, None), (2, " \n"), (3, "fine words here"), (3, "fine words here"), (None, "more fine words")] * 3
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert {r.kept for r in got if r.doc_id in (1, 2)} == {False}
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_label_model_discounts_a_noisy_heuristic():
    # bits 0 and 1 speak up together; bit 2 speaks up anywhere
    patterns, counts = np.array([0, 3, 4, 7]), np.array([600.0, 100, 300, 50])
    unfit = dict(zip(patterns, fit_label_model(patterns, counts)))
    assert unfit[3] > 0.9 and unfit[7] > 0.9 and unfit[0] < 0.5
    assert len(HEURISTICS) == 10
