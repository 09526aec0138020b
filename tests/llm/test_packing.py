"""Packed sequences hold every text whole, keep to capacity and have no conflicts."""

from __future__ import annotations

import random
from collections import defaultdict

from flowmetrics.llm.packing import best_fit, pack_documents
from flowmetrics.llm.queries import packed_sequences


def test_best_fit_takes_the_tightest_compatible_sequence():
    # 6 and 5 open two sequences; 3 fits both, the tighter one first unless it conflicts
    assert best_fit([6, 5, 3], [0, 0, 0], [0, 0, 0], 10) == [0, 1, 0]
    assert best_fit([6, 5, 3], [1, 0, 1], [0, 0, 0], 10) == [0, 1, 1]
    assert best_fit([6, 5, 3], [1, 0, 0], [0, 1, 1], 10) == [0, 1, 0]
    assert best_fit([6, 5, 3], [1, 2, 3], [0, 0, 0], 10) == [0, 1, 2]
    assert best_fit([10, 10], [0, 0], [0, 0], 10) == [0, 1]


def test_packs_every_text_whole(spark):
    rng = random.Random(2)
    rows = [(i, " é".join(["w"] * rng.choice([0, 1, 5, 30, 49, 50, 51, 99, 100, 333])), rng.choice("aaabcd"))
            for i in range(500)]
    rows += [(1000, None, None), (1001, "", "a"), (1002, "x y", None), (1002, "x y", None)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), 50).collect()
    texts, sizes, clusters = defaultdict(list), defaultdict(int), defaultdict(list)
    whole = {doc: text or "" for doc, text, _ in rows}
    for r in packed:
        texts[r.doc_id].append((r.piece, r.text))
        sizes[r.sequence] += r.n_tokens
        if whole[r.doc_id]:
            clusters[r.sequence].append(whole[r.doc_id])
    assert max(sizes.values()) <= 50
    assert all(len(set(c)) == len(c) for c in clusters.values())
    for doc, text in whole.items():
        assert "".join(t for _, t in sorted(texts[doc])) == text * (2 if doc == 1002 else 1)
    assert sum(sizes.values()) == sum(len(t.encode().split()) + 1 for _, t, _ in [(d, t or "", s) for d, t, s in rows])


def test_near_copies_never_share_a_sequence(spark, scratch):
    words = [f"w{i}" for i in range(60)]
    text = " ".join(words)
    copies = [text, text, text.upper(), *(" ".join([*words[:-1], f"x{i}"]) for i in range(5))]
    rows = [(i, copy, f"s{i}") for i, copy in enumerate(copies)]
    rows += [(None, text, "s20"), (3, text + " more", "s21"), (30, "", "s30"), (31, "", "s31"), (32, None, "s32")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    packed = packed_sequences(spark, scratch).collect()
    assert len(packed) == len(rows)
    long = [r.sequence for r in packed if r.n_tokens > 1]
    assert len(set(long)) == len(long) == 10
    empty = {r.doc_id: r.sequence for r in packed if r.n_tokens == 1}
    assert empty[30] != empty[31]


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
