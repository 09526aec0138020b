"""The package's operators applied to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm.bpe import decode_tokens, encode_texts, read_ranks
from flowmetrics.llm.embedding_dedup import near_vectors
from flowmetrics.llm.language_model import score_documents
from flowmetrics.llm.lexical_search import search_documents
from flowmetrics.llm.license_scan import scan_licenses
from flowmetrics.llm.minhash_dedup import near_duplicates
from flowmetrics.llm.packing import pack_documents
from flowmetrics.llm.quality import judge_quality
from flowmetrics.llm.sharding import shard_documents
from flowmetrics.llm.storage import stored
from flowmetrics.llm.substring_dedup import remove_repeated_passages
from flowmetrics.llm.suffix_dedup import remove_repeated_bytes


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document once strings of 100 bytes that occur
    earlier in the corpus are removed."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs, window=100).select(
        "document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document once passages of 35 words that occur
    anywhere else are removed."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, window=35).select(
        "document.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    return near_duplicates(_table(spark, root, "documents").select("doc_id", "text"), percent=85, width=5)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are fit for training, judged without hand labels."""
    return judge_quality(_table(spark, root, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The training sequence, and the place in it, of every document. Texts that share at
    least 80% of their five-word shingles, directly or through others, are kept apart."""
    # an id of its own for every text, also where doc_id is missing or repeated
    docs = _table(spark, root, "documents").select("doc_id", "text", "source", F.xxhash64("doc_id", "text").alias("key"))
    groups = stored(near_duplicates(docs.select("key", "text"), percent=80, width=5, id_column="key")
                    .where("n_shingles > 0").select("key", "component_id").dropDuplicates(["key"]), "text_groups")
    # texts without words are in no group; equal ones are kept apart all the same
    cluster = F.coalesce("component_id", F.when(F.col("text").isNotNull(), F.xxhash64("text")))
    return pack_documents(docs.join(groups, "key", "left").withColumn("cluster", cluster),
                          capacity=2048, cluster_column="cluster").drop("text")


def even_shards(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards of nearly equal size in bytes, equal texts together."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return shard_documents(docs, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every text's token ids under the multilingual byte-level vocabulary in the folder
    TOKENIZER_DIR, and what they decode to, both as digests."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode_texts(_table(spark, root, "documents").select("doc_id", "text"), ranks)
    return decode_tokens(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9, whatever their labels."""
    return near_vectors(_table(spark, root, "embeddings").select("vec_id", "embedding"), threshold=0.9)


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log-likelihood under a language model trained on nine tenths of them."""
    return score_documents(_table(spark, root, "documents").select("doc_id", "text"))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document names, how far they restrict its use, and where the
    three most frequent notices stand."""
    scanned = scan_licenses(_table(spark, root, "documents").select("doc_id", "text"))
    base = F.filter("notices", lambda n: n["phrase"].isin("cc by", "general public license", "all rights reserved"))
    names = lambda licenses: F.array_join(F.array_sort(F.array_distinct(licenses)), ",")
    return scanned.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"), names(F.col("base.license")).alias("base_labels"),
        names(F.col("licenses")).alias("labels"), F.col("restriction").alias("score"))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return search_documents(_table(spark, root, "documents").select("doc_id", "text"),
                            _table(spark, root, "benchmark").select("item_id", "text"), limit=10)
