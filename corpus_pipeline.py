"""From raw documents to training sequences: judge quality, drop near copies, cut
repeated text, pack.

``run`` applies the stages to a tables folder; each stage takes the documents that
the one before it kept and wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm.minhash_dedup import near_duplicates
from flowmetrics.llm.packing import pack_documents
from flowmetrics.llm.quality import judge_quality
from flowmetrics.llm.storage import stored
from flowmetrics.llm.suffix_dedup import remove_repeated_bytes


def drop_unfit(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    unfit = judge_quality(docs.select("doc_id", "text")).where("NOT kept").select("doc_id")
    return docs.join(unfit, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates: the one of smallest id."""
    copies = near_duplicates(docs.select("doc_id", "text"), percent=80, width=5).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without strings of 100 bytes that occur earlier in the corpus."""
    cut = remove_repeated_bytes(docs, window=100, as_text=True).select("document.*", F.col("kept").alias("text"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(
            docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens, one row per document piece with its text."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("quality_classifier", drop_unfit),
    ("near_duplicates", drop_near_copies),
    ("repeated_text", cut_repeated_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``<sf_dir>/documents.parquet``; every stage's result is written
    under the shared checkpoint folder and read back by the next."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
