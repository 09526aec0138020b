"""A quality classifier trained without hand labels.

Overlapping heuristics each say whether something speaks against a document.
Expectation-maximisation over all documents' vote patterns estimates how often
each heuristic speaks up on unfit and on fit documents, which turns a pattern
into a probability. Those probabilities then train a linear scorer on hashed
words, which also judges documents that no heuristic knows.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.hashing import word_codes

BUCKETS = 1 << 18
#: Common English insults.
ABUSIVE_TERMS = """
arsehole asshole bastard bitch clown crap creep cretin degenerate despicable dimwit disgusting dumb dumbass filth
fool freak garbage halfwit hateful idiot idiotic imbecile jerk loser lowlife lunatic moron moronic nitwit pathetic
pig repulsive retard scum scumbag shithead slut stupid trash twat ugly vermin whore worthless wretch
""".split()
#: What the votes' bits stand for, from the lowest.
HEURISTICS = ["symbols", "symbol_words", "capitals", "exclamations", "repeated_lines", "few_distinct_words",
              "few_distinct_pairs", "abusive_term", "several_abusive_terms", "no_words"]

_SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"
_CAPITALS = bytes(range(65, 91))
_TO_WORDS = bytes.maketrans(bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127))
                            + _CAPITALS, b" " * 32 + bytes(range(97, 123)))


def _votes(data: bytes, abusive: set[bytes]) -> tuple[int, set[bytes]]:
    """The heuristics' votes as bits, and the text's distinct plain words."""
    plain, words = data.translate(_TO_WORDS).split(), data.split()
    distinct, size, count = set(plain), max(1, len(data)), max(1, len(words))
    symbols = len(data) - len(data.translate(None, _SYMBOLS))
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    abuse = len(abusive & distinct)
    marks = (
        symbols > 0.03 * size,
        symbols > 0.2 * count,
        capitals > 0.3 * size and count > 3,
        data.count(b"!") > 0.2 * count and count > 3,
        len(lines) > 3 and len(set(lines)) < 0.7 * len(lines),
        len(words) > 40 and len(set(words)) < 0.25 * len(words),
        len(words) > 40 and len(set(zip(words, words[1:]))) < 0.5 * len(words),
        abuse > 0,
        abuse > 1,
        not plain,
    )
    return sum(1 << i for i, mark in enumerate(marks) if mark), distinct


def _features(votes: int, distinct: Iterable[bytes]) -> np.ndarray:
    """Hashed buckets: the distinct words, and one bucket for each heuristic that speaks."""
    words = word_codes(list(distinct)) % np.uint64(BUCKETS - len(HEURISTICS))
    spoken = [BUCKETS - 1 - i for i in range(len(HEURISTICS)) if votes >> i & 1]
    return np.unique(np.r_[words.astype(np.int32), np.array(spoken, np.int32)])


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that a document is unfit, per vote pattern that ``counts`` documents show.

    A two-class model with heuristics independent within a class; it starts from
    "unfit if anything speaks against it".
    """
    votes = (patterns[:, None] >> np.arange(len(HEURISTICS)) & 1).astype(float)
    unfit = np.where(patterns > 0, 0.9, 0.05)
    for _ in range(rounds):
        logs = []
        for weight in (counts * unfit, counts * (1 - unfit)):
            rate = (weight @ votes + 0.01) / (weight.sum() + 1)
            logs.append(np.log(weight.sum() + 1) + votes @ np.log(rate) + (1 - votes) @ np.log1p(-rate))
        before, unfit = unfit, 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
        if np.abs(before - unfit).max(initial=0) < 1e-6:
            break
    return unfit


def fit_scorer(features: list[np.ndarray], unfit: np.ndarray, epochs: int = 12) -> np.ndarray:
    """Logistic regression on hashed features against probabilities, by adaptive
    gradient steps over small batches. The last weight is the intercept."""
    weights, squares = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-6)
    order = np.random.default_rng(0)
    for _ in range(epochs if features else 0):
        for rows in np.array_split(order.permutation(len(features)), -(-len(features) // 64)):
            flat = np.concatenate([features[i] for i in rows])
            owner = np.repeat(np.arange(len(rows)), [len(features[i]) for i in rows])
            margin = np.bincount(owner, weights[flat], minlength=len(rows)) + weights[-1]
            error = 1 / (1 + np.exp(-np.clip(margin, -50, 50))) - unfit[rows]
            touched, place = np.unique(np.r_[flat, BUCKETS], return_inverse=True)
            slope = np.bincount(place, np.r_[error[owner], error.sum()]) / len(rows) + 1e-5 * weights[touched]
            squares[touched] += slope**2
            weights[touched] -= 0.1 * slope / np.sqrt(squares[touched])
    return weights


def judge_quality(docs: DataFrame, sample_rows: int = 20_000, abusive_terms: Iterable[str] = ABUSIVE_TERMS,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Judge every document.

    The label model uses the votes on all documents; the linear scorer is fitted on
    about ``sample_rows`` of them, picked by a hash of the id; rows without an id are
    judged, but never picked. Returns one row per input
    row: the id, ``votes`` (bits, see ``HEURISTICS``), ``weak_label`` and ``score`` (the
    label model's and the scorer's probability that it is unfit) and ``kept`` (score
    below one half). Texts that are null or have no word are never kept. Repeated rows
    are judged alike; a null id is passed on.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    abusive = {term.lower().encode() for term in abusive_terms}

    def vote(batches):
        for batch in batches:
            votes = [_votes((x.as_py() or "").encode(), abusive)[0] for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(votes, pa.int32())], names=["votes"])

    # a row for each pattern that occurs
    patterns = texts.select("text").mapInArrow(vote, "votes int").groupBy("votes").count().toPandas()
    unfit = fit_label_model(patterns["votes"].to_numpy(np.int64), patterns["count"].to_numpy(float))
    probability = dict(zip(patterns["votes"].tolist(), unfit.tolist()))

    def sample(batches):
        for batch in batches:
            rows = [_votes((x.as_py() or "").encode(), abusive) for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v for v, _ in rows], pa.int32()), pa.array([_features(*r) for r in rows], pa.list_(pa.int32()))],
                names=["votes", "features"])

    total = max(1, int(patterns["count"].sum()))
    train = (texts.where(F.col("id").isNotNull() & (F.pmod(F.xxhash64("id"), F.lit(total)) < sample_rows)).select("text")
             .mapInArrow(sample, "votes int, features array<int>").toPandas())
    # in order of content, so that a run repeats its result whatever order rows arrive in
    train = train.iloc[np.lexsort(([len(x) for x in train["features"]], [int(np.sum(x)) for x in train["features"]]))]
    weights = fit_scorer([np.asarray(x) for x in train["features"]], np.array([probability[v] for v in train["votes"]]))
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))  # BUCKETS + 1 numbers

    def score(batches):
        for batch in batches:
            weights, votes, scores = shared.value, [], []
            for text in batch.column(1):
                own, distinct = _votes((text.as_py() or "").encode(), abusive)
                margin = float(weights[_features(own, distinct)].sum(dtype=np.float64) + weights[-1])
                votes.append(own)
                scores.append(1 / (1 + np.exp(-np.clip(margin, -50, 50))) if distinct else 1.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(votes, pa.int32()), pa.array([probability.get(v, 1.0) for v in votes], pa.float64()),
                 pa.array(scores, pa.float64()), pa.array([s < 0.5 for s in scores], pa.bool_())],
                names=["id", "votes", "weak_label", "score", "kept"])

    kind = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(score, f"id {kind}, votes int, weak_label double, score double, kept boolean")
            .withColumnRenamed("id", id_column))
