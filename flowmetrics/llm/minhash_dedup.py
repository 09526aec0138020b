"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch is its ``SKETCH``
smallest hashes. Inverted lists of the retained values show how far sketches
overlap. A linked pair must share a number of retained values, so documents that
share too few with anyone leave, and the others are listed under their rarest
values only, which keeps common phrases out of the lists.

Large groups of copies are joined without forming their pairs: every list links
its members to one hub, the document with the fewest values of its own. Only
documents that remain apart in a list are compared once more, under the rarest
of all their shingles, which is a lossless filter. Every candidate pair passes
the estimate from the union of both sketches, then exact Jaccard on full sets.
Where many documents share such a shingle and still remain apart, they are copies
that drifted too far from each other. These lists are compared in tiles, which hold the
overlaps of all their documents as one matrix and pass on no more links than join them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.components import connected_components
from flowmetrics.llm.hashing import mix, split_words, window_hashes, word_codes
from flowmetrics.llm.storage import stored

SKETCH = 64
#: Longer lists are compared in tiles of at most so many documents and shingles.
_CROWD, _TILE_DOCS, _TILE_SHINGLES = 64, 512, 400_000
#: Standard errors that a sketch may fall short of a linked pair's expected overlap.
_MARGIN = 5.5


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word shingles; a shorter text is one shingle."""
    codes = word_codes(split_words(text, lower=True))
    if len(codes) < width:
        return mix(window_hashes(codes, len(codes)) + np.uint64(len(codes))) if len(codes) else codes
    return np.unique(window_hashes(codes, width))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _sketches(width: int):
    def sketch(batches):
        for batch in batches:
            sets = [shingle_set(x.as_py(), width) for x in batch.column(1)]
            ids = np.frombuffer(b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in sets), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids[:, 0]),
                 pa.array(ids[:, 1]), _lists([s[:SKETCH] for s in sets])],
                names=["doc", "n", "set_a", "set_b", "sketch"])

    return sketch


def _fewest_shared(n: Column, percent: int) -> Column:
    """Retained values that a document of ``n`` shingles shares with any linked one, at least."""
    t = percent / 100
    whole = F.ceil(n * percent / 100) - F.greatest(F.lit(0), F.floor(n * 100 / percent) - SKETCH)
    expected = math.floor(SKETCH * t - _MARGIN * math.sqrt(SKETCH * t * (1 - t)))
    return F.when(n <= SKETCH, F.greatest(whole, F.lit(min(expected, SKETCH)) * (n == SKETCH).cast("int"), F.lit(1))
                  ).otherwise(F.lit(max(1, expected)))


def _rarest(values: DataFrame, size: Column, fewest: Column) -> DataFrame:
    """Per document, the values it shares with others that a linked document must
    hold one of: the rarest ``size - fewest + 1``, less those nobody else has."""
    common = values.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = (values.join(common, "value").groupBy("doc", "n")
              .agg(F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("shared"))
              .withColumn("own", size - F.size("shared")))
    reach = (size - fewest + 1 - F.col("own")).cast("int")
    return (shared.where(reach > 0)
            .select("doc", "n", "own", F.posexplode(F.slice("shared", F.lit(1), reach)).alias("place", "held"))
            .select("doc", "n", "own", "place", F.col("held.value").alias("value")))


def _verified(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are alike enough."""
    t = percent / 100
    side = lambda df, name, column: df.select(F.col("doc").alias(name), F.col(column).alias(f"{column}_{name}"))
    likely = pairs.join(side(sketches, "a", "sketch"), "a").join(side(sketches, "b", "sketch"), "b")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    both = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
    least = t - _MARGIN * math.sqrt(t * (1 - t) / SKETCH)
    likely = likely.where(both >= least * F.size(union)).select("a", "b")

    def exact(batches):
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            alike = []
            left, right = batch.column("a").to_pylist(), batch.column("b").to_pylist()
            for i, (a, b) in enumerate(zip(left, right)):
                sets = []
                for doc, column in ((a, "text_a"), (b, "text_b")):
                    if doc not in known:
                        if len(known) >= 500:
                            known.clear()
                        known[doc] = shingle_set(batch.column(column)[i].as_py(), width)
                    sets.append(known[doc])
                common = len(np.intersect1d(*sets, assume_unique=True))
                alike.append(100 * common >= percent * (len(sets[0]) + len(sets[1]) - common))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return (likely.join(side(texts, "a", "text"), "a").join(side(texts, "b", "text"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(exact, "a long, b long"))


def _overlaps(sets: pa.ListArray) -> np.ndarray:
    """How many values every two of the sets have in common."""
    size = len(sets)
    owners = np.repeat(np.arange(size), np.diff(sets.offsets.to_numpy()))
    _, values, holders = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    owners, values = owners[holders[values] > 1], values[holders[values] > 1]
    order = np.argsort(values, kind="stable")
    owners, values = owners[order], np.cumsum(np.diff(values[order], prepend=-1) > 0) - 1
    common = np.zeros((size, size))
    for begin in range(0, int(values[-1]) + 1 if len(values) else 0, 4096):
        low, high = np.searchsorted(values, [begin, begin + 4096])
        held = np.zeros((size, 4096), np.float32)
        held[owners[low:high], values[low:high] - begin] = 1
        common += held @ held.T
    return common.astype(np.int64)


def _links_of_tile(percent: int):
    def compare(tile: pa.Table) -> pa.Table:
        """Links between documents of different labels, as few as tie the same labels together."""
        tile = tile.combine_chunks()
        docs, labels, sizes = (tile[c].to_numpy() for c in ("doc", "label", "n"))
        common = _overlaps(tile["values"].chunk(0))
        alike = (100 + percent) * common >= percent * (sizes[:, None] + sizes[None, :])
        alike &= labels[:, None] != labels[None, :]
        parent = {label: label for label in labels.tolist()}

        def root(label):
            while parent[label] != label:
                parent[label] = label = parent[parent[label]]
            return label

        links = []
        for i, j in zip(*np.nonzero(np.triu(alike))):
            x, y = root(int(labels[i])), root(int(labels[j]))
            if x != y:
                parent[x] = y
                links.append((min(docs[i], docs[j]), max(docs[i], docs[j])))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return compare


def _tiled_links(members: DataFrame, crowded: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within long lists: ``members`` has a row per list and document, ``crowded``
    the number of each list's documents and of their shingles."""
    blocks = F.ceil(F.greatest(F.col("members") / _TILE_DOCS, F.col("shingles") / _TILE_SHINGLES)).cast("int")
    block = F.pmod(F.xxhash64("doc"), "blocks").cast("int")
    tiles = (members.select("value", "doc", "label").join(crowded.select("value", blocks.alias("blocks")), "value")
             .select("value", "doc", "label", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("value", "doc", "label", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")))
    return (tiles.join(sets, "doc").groupBy("value", "x", "y")
            .applyInArrow(_links_of_tile(percent), "a long, b long").distinct())


def _pair(x: str, y: str) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def near_duplicates(docs: DataFrame, percent: int = 85, width: int = 5, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least
    ``percent`` / 100, directly or through others.

    Returns one row per input row: the id, ``n_shingles`` (distinct), ``component_id``
    (the smallest id reachable by links, itself included) and ``kept`` (whether it is
    that smallest id). Ids are integers. Null and blank texts have no shingles and link
    with nothing; rows that repeat an id and its text are one document; a row without
    an id links with nothing, has a null component and is kept.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    sketches = stored(texts.mapInArrow(
        _sketches(width), "doc long, n long, set_a long, set_b long, sketch array<long>"), "sketches")
    sets = sketches.where("n > 0 AND doc IS NOT NULL").groupBy("set_a", "set_b").agg(F.min("doc").alias("first"))
    distinct = sketches.join(sets.select(F.col("first").alias("doc")), "doc", "left_semi").dropDuplicates(["doc"])

    n, held = F.col("n"), F.least("n", F.lit(SKETCH))
    values = distinct.select("doc", "n", F.explode("sketch").alias("value"))
    lists = stored(_rarest(values, held, _fewest_shared(n, percent)), "sketch_lists")
    near = stored(texts.join(lists.select("doc").distinct(), "doc", "left_semi").dropDuplicates(["doc"]), "near_texts")
    near_sketches = sketches.join(near.select("doc"), "doc", "left_semi").select("doc", "sketch").dropDuplicates(["doc"])

    fit = lambda x, y: 100 * F.least(x, y) >= percent * F.greatest(x, y)
    hubs = lists.groupBy("value").agg(F.min_by(F.struct("doc", "n"), F.struct("own", "doc")).alias("hub"))
    spokes = (lists.join(hubs, "value").where((F.col("doc") != F.col("hub.doc")) & fit(F.col("n"), F.col("hub.n")))
              .select(*_pair("doc", "hub.doc")).distinct())
    links = stored(_verified(spokes, near_sketches, near, width, percent), "near_links")
    groups = connected_components(links)

    label = F.coalesce("component", "doc").alias("label")
    labelled = lists.join(groups.withColumnRenamed("id", "doc"), "doc", "left").select("doc", "value", label)
    mixed = labelled.groupBy("value").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    apart = labelled.join(mixed, "value", "left_semi").select("doc", "label").distinct()

    def all_shingles(batches):
        for batch in batches:
            sets = [shingle_set(x.as_py(), width) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array([len(s) for s in sets], pa.int64()), _lists(sets)],
                names=["doc", "n", "values"])

    sets_of = lambda some: near.join(some, "doc", "left_semi").select("doc", "text").mapInArrow(
        all_shingles, "doc long, n long, values array<long>")
    full = sets_of(apart).select("doc", "n", F.explode("values").alias("value"))
    # the smaller document of a linked pair shares one of even fewer of its rarest shingles
    smaller = n - F.ceil(2 * percent * n / (100 + percent)) + 1 - F.col("own")
    rare = stored(_rarest(full, n, F.ceil(n * percent / 100)).withColumn("indexed", F.col("place") < smaller)
                  .join(apart, "doc"), "shingle_lists")
    main = rare.groupBy("value").agg(F.min_by("label", F.struct("own", "doc")).alias("main"), F.min("label").alias("low"),
                                     F.max("label").alias("high"), F.count("*").alias("members"),
                                     F.sum("n").alias("shingles")).where("low < high").drop("low", "high")
    crowded = stored(main.where(F.col("members") > _CROWD), "crowded_lists")
    in_crowd = rare.join(crowded.select("value"), "value", "left_semi")
    x = rare.join(main.where(F.col("members") <= _CROWD), "value").where("label != main").alias("x")
    y = rare.alias("y")
    c = F.col
    x_smaller = F.struct(c("x.n"), c("x.doc")) < F.struct(c("y.n"), c("y.doc"))
    # counting from the first value that a pair shares, both must still hold enough to be linked
    most = F.least(c("x.n") - c("x.own") - c("x.place"), c("y.n") - c("y.own") - c("y.place"))
    rest = (x.join(y, (c("x.value") == c("y.value")) & (c("x.label") != c("y.label")) & fit(c("x.n"), c("y.n"))
                   & F.when(x_smaller, c("x.indexed")).otherwise(c("y.indexed"))
                   & ((100 + percent) * most >= percent * (c("x.n") + c("y.n"))))
            .select(*_pair("x.doc", "y.doc")).distinct())
    more = stored(_verified(rest, near_sketches, near, width, percent).unionByName(
        _tiled_links(in_crowd, crowded, sets_of(in_crowd.select("doc").distinct()), percent)), "near_links")
    groups = connected_components(links.unionByName(more)).withColumnRenamed("id", "first")

    component = F.coalesce("component", "first", "doc")
    return (sketches.select("doc", "n", "set_a", "set_b")
            .join(sets.join(groups, "first", "left"), ["set_a", "set_b"], "left")
            .withColumn("component", F.when(F.col("n") == 0, F.col("doc")).when(F.col("doc").isNotNull(), component))
            .select(F.col("doc").alias(id_column), F.col("n").alias("n_shingles"),
                    F.col("component").alias("component_id"),
                    F.coalesce(F.col("doc") == F.col("component"), F.lit(True)).alias("kept")))
