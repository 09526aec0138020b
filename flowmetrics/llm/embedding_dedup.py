"""Near-duplicate embeddings by randomly rotated binary codes.

A unit vector is rotated at random and kept as the signs of its coordinates with one
correction factor, its inner product with its own code. Dividing by that factor makes
the inner product of a code and another rotated vector an unbiased estimate of the
cosine, with an error bound that holds for all but a few pairs in ten thousand. Only
pairs whose upper bound reaches the threshold are computed again in double precision.

Candidates meet in buckets: each of several tables turns the vectors at random and buckets
them by the axis that each lies closest to, or by several such axes. The number of tables
follows from the wanted recall, which is for pairs right at the threshold; closer ones are
found more surely. A pair counts in the first table where it meets. Links are summed up
inside the buckets, never listed, and a large bucket is cut into tiles that meet two by
two. Large inputs are dealt one table at a time, so that the disk holds the vectors once
and not once per table.
"""

from __future__ import annotations

import hashlib
import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.components import connected_components
from flowmetrics.llm.storage import stored

#: Vectors that an average bucket should hold, and the most that one tile may.
BUCKET, TILE = 512, 2000
#: Coordinates that may be dealt to buckets at once; at least one table is.
DEALT = 64_000_000
_DEVIATIONS = 4.0


def rotation(size: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def cosine_bounds(vectors: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimates of the cosines of rotated unit ``vectors``, known by code and correction
    factor only, with rotated unit ``others``; and each vector's error bound."""
    size = vectors.shape[1]
    codes = np.where(vectors >= 0, np.float32(1), np.float32(-1)) / np.float32(math.sqrt(size))
    factor = np.maximum((codes * vectors).sum(axis=1), 1e-6)
    error = _DEVIATIONS * np.sqrt(np.maximum(0, 1 - factor**2) / factor**2 / max(1, size - 1))
    return codes @ others.T.astype(np.float32) / factor[:, None], error


def collision_chance(size: int, axes: int, threshold: float) -> float:
    """How surely two vectors with a cosine of ``threshold`` lie closest to the same of the
    first ``axes`` axes after a random rotation, less three standard errors."""
    rng, met = np.random.default_rng(7), []
    for _ in range(20):
        a, b = rng.standard_normal((2, 1000, size))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b -= (a * b).sum(axis=1, keepdims=True) * a
        b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
        met.append(_closest(a[:, :axes]) == _closest((threshold * a + math.sqrt(1 - threshold**2) * b)[:, :axes]))
    chance = np.mean(met)
    return max(0.01, chance - 3 * math.sqrt(chance * (1 - chance) / 20_000))


def _closest(turned: np.ndarray) -> np.ndarray:
    """The axis, in either direction, that each row lies closest to."""
    axis = np.abs(turned).argmax(axis=-1)
    return 2 * axis + (np.take_along_axis(turned, axis[..., None], axis=-1)[..., 0] >= 0)


def _units(vectors: pa.Array, size: int, kind: str) -> np.ndarray:
    x = np.frombuffer(b"".join(vectors.to_pylist()), kind).reshape(-1, size).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that the squares neither vanish nor overflow
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def _fit_vectors(size: int, kind: str):
    """Vectors that can be compared, as bytes, with a digest that those of one direction share."""

    def fit(batches):
        for batch in batches:
            batch = batch.filter(pc.and_(pc.is_valid(batch.column(0)), pc.fill_null(
                pc.equal(pc.list_value_length(batch.column(1)), size), False)))
            x = pc.fill_null(batch.column(1).flatten(), float("nan")).to_numpy(zero_copy_only=False).reshape(-1, size)
            top = np.abs(x).max(axis=1)
            good = np.isfinite(top) & (top > 0)
            x = x[good].astype(kind)
            scaled = x.astype(np.float64) / top[good, None].astype(np.float64) + 0.0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(good)),
                 pa.array([hashlib.blake2b(row.tobytes(), digest_size=16).digest() for row in scaled], pa.binary()),
                 pa.array([row.tobytes() for row in x], pa.binary())], names=["id", "digest", "vector"])

    return fit


def _bucket_keys(size: int, kind: str, tables: int, parts: int, axes: int):
    def keys(batches):
        planes = [[rotation(size, 1000 + t * parts + part)[:axes].T for part in range(parts)] for t in range(tables)]
        for batch in batches:
            if not len(batch):
                continue
            units, found = _units(batch.column("vector"), size, kind), np.zeros((len(batch), tables), np.int32)
            for t, turns in enumerate(planes):
                for turn in turns:
                    found[:, t] = found[:, t] * (2 * axes) + _closest(units @ turn)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.int32()))],
                                             names=[*batch.schema.names, "keys"])

    return keys


def _link(group: pa.Table, size: int, kind: str, threshold: float, turn: np.ndarray) -> pa.RecordBatch:
    """Per vector of a tile pair: how many vectors it links to, and a smaller one it is connected with."""
    column = lambda name: group.column(name).to_numpy()
    ids, copies, tile = column("id"), column("copies"), column("tile")
    table, apart = column("bucket")[0] >> 32, column("low")[0] != column("high")[0]
    units = _units(group.column("vector"), size, kind)
    keys = np.stack(group.column("keys").to_pylist())[:, :table]
    turned = (units @ turn).astype(np.float32)
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    pairs = []
    for at in range(0, len(ids), 256):
        estimate, error = cosine_bounds(turned[at : at + 256], turned)
        a, b = np.nonzero(estimate + error[:, None] >= threshold)
        a += at
        right = (a < b) & ((tile[a] != tile[b]) | (not apart))
        a, b = a[right], b[right]
        for part in range(0, len(a), 20_000):
            x, y = a[part : part + 20_000], b[part : part + 20_000]
            near = (np.einsum("ij,ij->i", units[x], units[y]) >= threshold) & ~(keys[x] == keys[y]).any(axis=1)
            pairs.append((x[near], y[near]))
    a, b = (np.concatenate(x) for x in zip(*pairs)) if pairs else (root[:0], root[:0])
    np.add.at(links, a, copies[b])
    np.add.at(links, b, copies[a])
    while len(a):  # smallest place reachable, by spreading it over the links
        least = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, least), np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            break
    found = links > 0
    return pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(links[found]), pa.array(ids[root[found]])],
                                      names=["a", "links", "b"])


def _link_tiles(size: int, kind: str, threshold: float):
    def link(batches):
        turn, waiting = rotation(size, 1), None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = (pa.concat_tables([waiting, table]) if waiting is not None else table).combine_chunks()
            if not len(table):
                continue
            group = np.stack([table.column(x).to_numpy() for x in ("bucket", "low", "high")])
            cuts = np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *cuts[:-1]], cuts):
                if end - start > 1:
                    yield _link(table.slice(start, end - start), size, kind, threshold, turn)
            waiting = table.slice(cuts[-1] if len(cuts) else 0)
        if waiting is not None and len(waiting) > 1:
            yield _link(waiting, size, kind, threshold, turn)

    return link


def _links_of_size(rows: DataFrame, size: int, threshold: float, recall: float) -> DataFrame:
    """Links among the vectors of one length: id, links and component of every fit one."""
    kind = "<f4" if dict(rows.dtypes)["vector"] == "array<float>" else "<f8"
    fit = rows.mapInArrow(_fit_vectors(size, kind), "id long, digest binary, vector binary")
    names = stored(fit.select("id", "digest"), "vector_names")
    count = names.agg(F.count_distinct("digest")).first()[0]
    buckets = count / BUCKET
    parts = math.ceil(math.log(buckets) / math.log(2 * size)) if buckets > 1 else 0
    axes = min(size, max(1, round(buckets ** (1 / parts) / 2))) if parts else 1
    together = collision_chance(size, axes, threshold) ** parts
    tables = math.ceil(math.log(1 - recall) / math.log(1 - together)) if together < 1 else 1

    classes = stored(
        fit.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .select("id", "copies", "vector").mapInArrow(
            _bucket_keys(size, kind, tables, parts, axes), "id long, copies long, vector binary, keys array<int>"),
        "vector_classes")
    bucket = (F.shiftleft(F.col("table").cast("long"), 32) + F.col("key")).alias("bucket")
    full = stored(classes.select(F.posexplode("keys").alias("table", "key")).groupBy("table", "key").count()
                  .where(F.col("count") > TILE).select("table", bucket, F.ceil(F.col("count") / TILE).alias("tiles")),
                  "full_buckets")
    tile = F.pmod(F.xxhash64("id"), F.coalesce("tiles", F.lit(1)))
    found, at_once = [], max(1, DEALT // max(1, count * size))
    for first in range(0, tables, at_once):
        last = min(first + at_once, tables)
        dealt = classes.select("id", "copies", "vector", F.slice("keys", 1, last).alias("keys"), F.explode(
            F.sequence(F.lit(first), F.lit(last - 1))).alias("table")).withColumn("key", F.get("keys", F.col("table")))
        crowded = F.broadcast(full.where(F.col("table").between(first, last - 1)).drop("table"))
        tiled = (dealt.select("id", "copies", "vector", "keys", bucket).join(crowded, "bucket", "left").withColumn("tile", tile)
                 .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("tiles", F.lit(1)) - 1)))
                 .withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
                 .select("bucket", "low", "high", "tile", "id", "copies", "vector", "keys"))
        found.append(stored(
            tiled.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "id")
            .mapInArrow(_link_tiles(size, kind, threshold), "a long, links long, b long"), "vector_links"))
    links = reduce(DataFrame.unionByName, found)
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    groups = connected_components(links.select("a", "b")).withColumnRenamed("id", "first")

    same = names.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    members = (names.join(same, "digest").select("id", "first", "copies")
               .join(counts, "first", "left").join(groups, "first", "left"))
    return members.select("id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                          F.coalesce("component", "first").alias("component"))


def near_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.9999, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """Group vectors whose cosine is at least ``threshold``, directly or through others.

    Returns one row per input row: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable by links, itself included) and ``kept``
    (whether it is that smallest id). Ids are unique integers. A vector that is null or
    zero, or has a null or non-finite component, links with nothing; so does a row
    without an id, which has a null component and is kept. Vectors are compared with
    those of their own length, one length after the other.
    """
    kind = "array<float>" if dict(vectors.dtypes)[vector_column] == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast(kind).alias("vector"))
    lengths = rows.groupBy(F.size("vector").alias("size")).count().where("size > 0 AND count > 1")
    sizes = [row["size"] for row in lengths.sort("size").collect()]
    found = [_links_of_size(rows, size, threshold, recall) for size in sizes]
    links = reduce(DataFrame.unionByName, found) if found else rows.where("false").select(
        "id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component"))
    component = F.coalesce("component", "id")
    return rows.select("id").join(links, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
