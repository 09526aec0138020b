"""The search finds what scoring every document for every query finds."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from flowmetrics.llm import lexical_search
from flowmetrics.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def score_all(docs, queries, limit):
    """Scores every document for every query."""
    counts = [(i, Counter(terms_of(text))) for i, text in docs if i is not None and terms_of(text)]
    total, words = len(counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    found = set()
    for item, text in set(queries):
        scores = []
        for i, c in counts:
            norm = 25 + 75 * sum(c.values()) * total // words
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * norm)) for t in terms_of(text) if c[t])
            if score > 0:
                scores.append((-score, i))
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:limit], 1)}
    return found


def made_up(seed, size):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["É", "ı", "a_b", "x\x00y"]
    pick = lambda n: " ".join(words[min(int(rng.expovariate(0.03)), 303)].upper() for _ in range(n))
    docs = [(i, pick(rng.choice([1, 3, 10, 40]))) for i in range(size)]
    docs += [(size + i, docs[i][1]) for i in range(50)]  # ties
    docs += [(size + 100, None), (size + 101, ""), (size + 102, "..."), (None, "w1 w2"), (size + 103, "w7 " * 70_000)]
    queries = [(i, pick(rng.randint(1, 30))) for i in range(40)]
    return docs, queries + [(1, queries[1][1]), (2, "w250"), (50, None), (51, "-"), (52, "never"), (None, "w3 w3 w9")]


@pytest.mark.parametrize("seed, size, tasks, chars", [(1, 300, 5, 16_000_000), (2, 6000, 1, 16_000_000), (3, 800, 2, 900)])
def test_finds_what_scoring_everything_finds(spark, monkeypatch, seed, size, tasks, chars):
    monkeypatch.setattr(lexical_search, "_QUERY_CHARS", chars)  # the last case takes several passes
    docs, queries = made_up(seed, size)
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(tasks)
    asked = spark.createDataFrame([(*q, "x") for q in queries], "item_id long, text string, doc_id string")
    found = search_documents(table, asked, limit=7).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == score_all(docs, queries, 7)


def test_many_shards(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "_SHARD_WORDS", 500)
    docs, queries = made_up(4, 1000)
    found = search_documents(spark.createDataFrame(docs, "doc_id int, text string").repartition(2),
                             spark.createDataFrame(queries, "item_id string, text string"))
    want = {(None if i is None else str(i), *rest) for i, *rest in score_all(docs, queries, 10)}
    assert set(map(tuple, found.collect())) == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search_documents(docs.where("false"), queries).count() == 0
    assert search_documents(docs, queries.where("false")).count() == 0
