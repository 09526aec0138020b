"""The best documents for many queries at once, by Block-Max MaxScore over index shards.

The documents of a partition are indexed in shards of bounded size, one row each. A
shard's lists are cut where every 1,024 documents end, so that blocks of different lists
cover the same documents, and each block keeps what bounds its scores: the greatest count
of its term and the shortest document.

A query visits the blocks of documents that promise most first. Lists whose bounds
together fall short of the tenth best score found so far are not essential: no document
can enter the result by them alone. Candidates come from the other lists, and are given up
before a block of the rest is unpacked where its bound leaves them short too. A task keeps
one heap of results per query for all its shards, and the heaps are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.llm.storage import stored
from flowmetrics.llm.terms import split_terms

BLOCK = 1024
#: A shard is closed once it has this many documents or indexed words.
_SHARD_DOCS, _SHARD_WORDS = 16 * BLOCK, 8_000_000
#: Characters of queries that one pass over the documents answers.
_QUERY_CHARS = 16_000_000
_SHARD = {
    "docs": (pa.int64(), "long"), "lengths": (pa.int64(), "long"),
    "terms": (pa.int32(), "int"), "holders": (pa.int64(), "long"),
    "block_list": (pa.int32(), "int"), "block_place": (pa.int32(), "int"), "block_size": (pa.int32(), "int"),
    "most": (pa.int64(), "long"), "shortest": (pa.int64(), "long"),
}


def _pack(places: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> bytes:
    """Blocks end to end: two bytes for each place within the block, then one, two or four
    for each count, whichever suffices for the block."""
    out, edges = [], np.concatenate([[0], np.cumsum(sizes)])
    places = places.astype("<u2")
    for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        part = counts[begin:end]
        out += [places[begin:end].tobytes(), part.astype(_width(int(part.max()))).tobytes()]
    return b"".join(out)


def _width(most: int) -> str:
    return "<u1" if most < 1 << 8 else "<u2" if most < 1 << 16 else "<u4"


def _shard(docs: list[int], lengths: list[int], words: list[np.ndarray]) -> dict:
    """Lists of the indexed words (numbers from 1; 0 stands for all others) of some documents."""
    owners = np.repeat(np.arange(len(docs)), [len(w) for w in words])
    terms = np.concatenate(words).astype(np.int64)
    keys, counts = np.unique(terms * len(docs) + owners, return_counts=True)
    terms, owners = keys // len(docs), keys % len(docs)
    lists, holders = np.unique(terms, return_counts=True)
    blocks = terms * (_SHARD_DOCS // BLOCK + 1) + owners // BLOCK
    starts = np.flatnonzero(np.diff(blocks, prepend=-1))
    sizes = np.diff(np.append(starts, len(blocks)))
    whole = np.array(lengths, np.int64)
    cut = bool(len(starts))
    return {
        "docs": docs, "lengths": lengths, "terms": lists, "holders": holders,
        "block_list": np.searchsorted(lists, terms[starts]), "block_place": owners[starts] // BLOCK, "block_size": sizes,
        "most": np.maximum.reduceat(counts, starts) if cut else counts,
        "shortest": np.minimum.reduceat(whole[owners], starts) if cut else counts,
        "data": _pack(owners % BLOCK, counts, sizes)}


def _indexer(numbers: dict[bytes, int]):
    def row(docs, lengths, words):
        shard = _shard(docs, lengths, words)
        return pa.RecordBatch.from_arrays(
            [*[pa.array([shard[name]], pa.list_(kind)) for name, (kind, _) in _SHARD.items()],
             pa.array([shard["data"]], pa.binary())], names=[*_SHARD, "data"])

    def index(batches):
        docs, lengths, words, indexed = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = split_terms(text.as_py())
                if not found:
                    continue
                known = np.fromiter(map(numbers.get, found, repeat(0)), np.int32, len(found))
                docs.append(doc_id)
                lengths.append(len(found))
                words.append(known[known > 0])
                indexed += len(words[-1])
                if len(docs) == _SHARD_DOCS or indexed >= _SHARD_WORDS:
                    yield row(docs, lengths, words)
                    docs, lengths, words, indexed = [], [], [], 0
        if docs:
            yield row(docs, lengths, words)

    return index


class _Lists:
    """A shard's lists with their bounds, which are unpacked as queries need them."""

    def __init__(self, shard: dict, total_docs: int, total_words: int):
        self.docs = shard["docs"]
        self._norms = 8 * (25 + 75 * shard["lengths"] * total_docs // total_words)
        self.terms = shard["terms"]
        self._places = shard["block_place"]
        self._most, self._sizes, self._data = shard["most"], shard["block_size"], shard["data"]
        widths = np.where(self._most < 1 << 8, 3, np.where(self._most < 1 << 16, 4, 6))
        self._starts = np.concatenate([[0], np.cumsum(widths * self._sizes)])
        shape = len(self.terms), -(-len(self.docs) // BLOCK)
        self.bounds, self.blocks = np.zeros(shape, np.int64), np.full(shape, -1)
        at = shard["block_list"], self._places
        shortest = 8 * (25 + 75 * shard["shortest"] * total_docs // total_words)
        self.bounds[at] = self._impact(self._most, shortest)
        self.blocks[at] = np.arange(len(self._places))
        self._unpacked = {}

    @staticmethod
    def _impact(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * counts // (1000 * counts + norms)

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Places within the block and the impact of the term on each."""
        if number not in self._unpacked:
            start, size = int(self._starts[number]), int(self._sizes[number])
            places = np.frombuffer(self._data, "<u2", size, start).astype(np.int64)
            counts = np.frombuffer(self._data, _width(int(self._most[number])), size, start + 2 * size).astype(np.int64)
            first = int(self._places[number]) * BLOCK
            self._unpacked[number] = places, self._impact(counts, self._norms[first + places])
        return self._unpacked[number]


def best_of_shard(lists: _Lists, terms: np.ndarray, weights: np.ndarray, limit: int,
                  best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``best`` (ids and scores, highest first) with what the shard adds to it, for a query
    of distinct ``terms`` with ``weights``."""
    at = np.searchsorted(lists.terms, terms)
    held = at < len(lists.terms)
    held[held] = lists.terms[at[held]] == terms[held]
    at, weights = at[held], weights[held]
    if not len(at):
        return best
    bounds = lists.bounds[at] * weights[:, None]
    order = np.argsort(bounds.max(axis=1), kind="stable")  # weakest list first
    at, weights, bounds = at[order], weights[order], bounds[order]
    reach = np.cumsum(bounds.max(axis=1))
    promise = bounds.sum(axis=0)
    for place in np.argsort(-promise, kind="stable").tolist():
        bar = int(best[1][-1]) if len(best[1]) == limit else 1
        if promise[place] < bar:
            break
        essential = int(np.searchsorted(reach, bar))  # the lists before it fall short of the bar
        scores = np.zeros(BLOCK, np.int64)
        blocks = lists.blocks[at, place].tolist()
        for i in range(essential, len(at)):
            if blocks[i] >= 0:
                places, impacts = lists.block(blocks[i])
                scores[places] += weights[i] * impacts
        found = np.flatnonzero(scores)
        rest = np.cumsum(bounds[:essential, place])
        for i in range(essential - 1, -1, -1):
            found = found[scores[found] + rest[i] >= bar]
            if not len(found):
                break
            if blocks[i] >= 0:
                places, impacts = lists.block(blocks[i])
                scores[places] += weights[i] * impacts
        found = found[scores[found] >= bar]
        if len(found):
            ids = np.concatenate([best[0], lists.docs[place * BLOCK + found]])
            values = np.concatenate([best[1], scores[found]])
            first = np.lexsort((ids, -values))[:limit]
            best = ids[first], values[first]
    return best


def _searcher(queries: list[tuple[int, np.ndarray, np.ndarray]], total_docs: int, total_words: int, limit: int):
    def search(batches):
        heaps = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for batch in batches:
            for i in range(batch.num_rows):
                shard = {name: batch.column(name)[i].values.to_numpy(zero_copy_only=False) for name in _SHARD}
                lists = _Lists({**shard, "data": batch.column("data")[i].as_py()}, total_docs, total_words)
                heaps = [best_of_shard(lists, terms, weights, limit, heap)
                         for (_, terms, weights), heap in zip(queries, heaps)]
        for (number, _, _), (ids, scores) in zip(queries, heaps):
            if len(ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), number)), pa.array(ids), pa.array(scores)],
                    names=["query", "doc_id", "score"])

    return search


def _search(docs: DataFrame, queries: list[tuple[int, str]], limit: int) -> DataFrame:
    """Results for a bounded number of queries, given with a number each."""
    spark = docs.sparkSession
    counted = [(number, Counter(split_terms(text))) for number, text in queries]
    numbers = {term: i + 1 for i, term in enumerate(sorted(set().union(*(c for _, c in counted))))}
    fields = ", ".join(f"{name} array<{kind}>" for name, (_, kind) in _SHARD.items())
    index = stored(docs.mapInArrow(_indexer(numbers), f"{fields}, data binary"), "search_index")
    total_docs, total_words = index.agg(
        F.sum(F.size("lengths")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()
    holders = dict(index.select(F.explode(F.arrays_zip("terms", "holders")).alias("x")).groupBy("x.terms")
                   .agg(F.sum("x.holders")).collect())
    weight = {n: math.floor(1000 * math.log((2 * total_docs + 2) / (2 * held + 1))) for n, held in holders.items()}
    plans = []
    for number, counts in counted:
        used = sorted((numbers[t], c) for t, c in counts.items() if weight.get(numbers[t]))
        if used:
            plans.append((number, np.array([n for n, _ in used]), np.array([weight[n] * c for n, c in used], np.int64)))
    shared = spark.sparkContext.broadcast(plans)
    return index.mapInArrow(lambda batches: _searcher(shared.value, total_docs, total_words, limit)(batches),
                            "query long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, limit: int = 10, id_column: str = "doc_id",
                     query_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The ``limit`` best documents for each query: its id, ``rank`` from 1, ``doc_id`` and
    ``score``; equal scores go by ascending id, and only scores above 0 count.

    A term adds its weight times its saturated count in the document, relative to the
    document's length; a term that the query repeats adds as often. The statistics
    cover all documents with a term. Queries equal in id and text count once; those of
    one id with different texts are ranked apart. Documents without an id cannot be
    named and are left out. Null texts have no terms, and other columns are ignored.

    Each pass over the documents answers queries of 16 million characters, which are held
    in every task; more of them take more passes.
    """
    asked = queries.select(F.col(query_column).alias("item"), F.col(text_column).alias("text")).where(
        "text IS NOT NULL").distinct().withColumn("query", F.xxhash64("item", "text"))
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).where(
        "doc_id IS NOT NULL")
    size = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-size // _QUERY_CHARS)
    found = docs.sparkSession.createDataFrame([], "query long, doc_id long, score long")
    for i in range(passes):
        part = asked.where(F.pmod("query", F.lit(passes)) == i).select("query", "text").collect()
        found = found.unionByName(_search(texts, [tuple(r) for r in part], limit))
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= limit)
    return ranked.join(asked.select("query", "item"), "query").select(
        F.col("item").alias(query_column), "rank", "doc_id", "score")
