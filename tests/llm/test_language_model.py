"""The language model's gradients, its base scores, and its gain on held-out made-up texts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from flowmetrics.llm import language_model as lm
from flowmetrics.llm.hashing import lowered_words, split_words


def test_words_of_a_column_are_those_of_each_text():
    texts = ["Ab c", "d", None, "", " x\ty ab", "É\u00a0A\x00 é", "a" * 300_000 + " b", "b C", "D " * 200_000]
    for part in (texts, texts[2:4], []):
        codes, last, offsets = lowered_words(pa.array(part, pa.string()))
        want = [split_words(x, lower=True) for x in part]
        words = [w for own in want for w in own]
        assert np.diff(offsets).tolist() == [len(own) for own in want]
        assert len(set(zip(words, codes.tolist()))) == len(set(words)) == len(set(codes.tolist()))
        assert [x | 32 for x in last.tolist()] == [w[-1] | 32 for w in words]


def test_gradients_follow_the_likelihood():
    rng = np.random.default_rng(0)
    weights = {name: 0.3 * rng.standard_normal(shape) for name, shape in lm._SHAPES.items()}
    inputs, targets = rng.integers(0, lm.HEAD + lm.ENDINGS, (2, 5, 4))
    inputs[2, 1] = lm.START  # a text ends and the next one begins
    targets[3:, 2] = -1
    state = rng.standard_normal((lm.HIDDEN, 4)).astype(np.float32)
    grad = lm._window(weights, state, inputs, targets, True)[2]
    word = targets[targets >= 0].min()
    for name, place in [("inputs", (inputs[0, 1], 3)), ("inputs", (inputs[2, 0], 20)), ("gates", (7, 5)), ("gates", (30, 5)),
                        ("classes", (2, 3)), ("class_bias", (1,)), ("words", (word, 4)), ("word_bias", (word,))]:
        ends = []
        for step in (0.01, -0.01):
            moved = {n: x.copy() for n, x in weights.items()}
            moved[name][place] += step
            ends.append(lm._window(moved, state, inputs, targets, False)[1].sum())
        assert np.isclose(-(ends[0] - ends[1]) / 0.02 / (targets >= 0).sum(), grad[name][place], rtol=0.02, atol=1e-4), name


def test_three_thousand_words_are_predicted_one_by_one():
    codes = np.arange(4000, dtype=np.uint64)
    ids = lm.Vocabulary(codes, 5000 - np.arange(4000)).ids(codes, np.zeros(4000, int))
    assert len(set(ids[:3000].tolist())) == 3000
    assert lm.HIDDEN >= 32


def test_next_word_probabilities_sum_to_one():
    weights = lm.first_weights(lm.Vocabulary(np.arange(5, dtype=np.uint64), np.arange(5) + 1), np.ones(lm.ENDINGS))
    words = np.arange(lm.HEAD + lm.ENDINGS)
    state = np.random.default_rng(1).standard_normal((lm.HIDDEN, 1)).astype(np.float32).repeat(len(words), 1)
    scores = lm._window(weights, state, np.zeros((1, len(words)), int), words[None], False)[1]
    assert np.isclose(np.exp(scores).sum(), 1, atol=1e-4)


def test_a_text_scores_alike_in_any_company():
    rng = np.random.default_rng(2)
    weights = {name: (0.3 * rng.standard_normal(shape)).astype(np.float32) for name, shape in lm._SHAPES.items()}
    documents = [rng.integers(0, lm.HEAD + lm.ENDINGS, n) for n in [1, 700, *rng.integers(1, 60, 500)]]
    alone = [lm._likelihoods(weights, [x])[0] for x in documents[:20]]
    assert np.allclose(lm._likelihoods(weights, documents)[:20], alone, rtol=1e-4)


def test_scores_of_a_table(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(f"{'AB'[i % 2]}{(i + j) % 40}" for j in range(rng.randint(1, 90)))) for i in range(600)]
    rows += [(700, None), (701, ""), (702, "never seen"), (None, "a0 unheard")]
    got = {r.doc_id: r for r in lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in rows}
    held = {i: i is None or zlib.crc32(str(i).encode()) % 10 == 0 for i in tokens}
    counts = Counter(t for i, own in tokens.items() if not held[i] for t in own)
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known) == (held[i], len(own), sum(counts[t] > 0 for t in own))
    for part in (True, False):
        own = [r for r in got.values() if r.held_out == part]
        assert sum(r.score for r in own) > sum(r.base_score for r in own)


def test_empty_table(spark):
    assert lm.score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
