"""The corpus stages on small made-up texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import drop_near_copies


def test_copies_with_four_fifths_of_their_shingles_in_common_are_dropped(spark):
    words = [f"w{i}" for i in range(104)]
    changed = lambda n: " ".join(words[:-n] + [f"x{n}.{i}" for i in range(n)])
    # of the 100 shingles of the first text, 90 are in the second (0.82) and 85 in the third (0.74)
    rows = [(1, " ".join(words)), (2, changed(10)), (3, changed(15))]
    kept = drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r.doc_id for r in kept) == [1, 3]


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(number):
    """Made-up prose, different for every number."""
    parts = ["ri", "ver", "an", "sto", "ne", "bri", "dge", "to", "wn", "win", "ter", "cro", "ss", "peo", "ple"]
    pick = random.Random(number)
    words = ["".join(pick.choices(parts, k=2)) for _ in range(120)]
    return " ".join(" ".join(words[i : i + 10]).capitalize() + "." for i in range(0, 120, 10))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_columns_and_take_empty_tables(spark, stage):
    docs = spark.createDataFrame([], DOCUMENTS).withColumn("kept", F.lit("own"))
    result = stage(spark, docs, "")
    assert result.columns == docs.columns and result.count() == 0


def test_unfit_documents_go_and_those_without_an_id_stay(spark):
    rows = [(i, prose(i), "en", "web", None) for i in range(300)]
    rows += [(900 + i, "$$$ ||| " * 40 + "=== " * i, "en", "web", None) for i in range(60)] + [(None, None, None, None, None)]
    kept = [r.doc_id for r in corpus_pipeline.drop_unfit(spark, spark.createDataFrame(rows, DOCUMENTS), "").collect()]
    assert set(range(300)) <= set(kept) and None in kept and not set(kept) & set(range(900, 960))


def test_repeated_passages_are_cut_once(spark):
    shared = prose(1)
    rows = [(1, shared, "en", "web", len(shared)), (2, "Own start. " + shared, "en", "web", None), (None, shared, None, None, 3)]
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeated_text(
        spark, spark.createDataFrame(rows, DOCUMENTS), "").collect()}
    assert found == {1: (shared, len(shared)), 2: ("Own start. ", None), None: (shared, len(shared))}


def test_run_over_a_folder(spark, tmp_path):
    long = " ".join(prose(i) for i in range(1000, 1060))
    rows = [(i, prose(i), "en", f"s{i % 4}", len(prose(i))) for i in range(300)]
    rows += [(400 + i, prose(i) + " More.", "en", "copy", None) for i in range(30)] + [(500, long, "en", "s1", len(long))]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(packed["doc_id"]) == {*range(300), 500}
    assert packed.groupby("sequence")["n_tokens"].sum().max() <= 2048
    assert "".join(packed[packed["doc_id"] == 500].sort_values("piece")["text"]) == long
