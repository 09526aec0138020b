"""Even shards of whole document groups by best-fit-decreasing bin packing.

Documents of equal text form an indivisible group. Groups go, from the largest to
the smallest, into the shard whose remaining capacity is the tightest that fits,
found by binary search in an ordered index of capacities.

Only a bounded number of items is packed on the driver: groups above a fixed
fraction of the corpus one by one, all smaller ones in bundles dealt by hash.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A group over 1 / LARGE of the corpus is packed by itself: there are at most LARGE.
LARGE = 20_000
BUNDLES = 10_000
#: Rows numbered in one task.
SLOT_ROWS = 20_000


def best_fit_decreasing(sizes: list[int], capacity: int, most: int) -> list[int] | None:
    """The bin of every item, sizes falling, or None if ``most`` bins do not hold them."""
    rooms: list[tuple[int, int]] = []
    chosen, used = [], 0
    for size in sizes:
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, shard = rooms.pop(at)
        elif used < most and size <= capacity:
            room, shard, used = capacity, used, used + 1
        else:
            return None
        insort(rooms, (room - size, shard))
        chosen.append(shard)
    return chosen


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """The shard of every item, sizes falling: the smallest capacity at which ``shards``
    bins are enough. An item over its fair share has a shard to itself."""
    alone, rest = 0, sum(sizes)
    while alone < min(shards - 1, len(sizes)) and sizes[alone] * (shards - alone) > rest:
        rest -= sizes[alone]
        alone += 1
    left, bins = sizes[alone:], shards - alone
    low = max(-(-rest // bins), max(left, default=0))
    high = 2 * low + 1
    while low < high:
        middle = (low + high) // 2
        if best_fit_decreasing(left, middle, bins) is None:
            low = middle + 1
        else:
            high = middle
    return [*range(alone), *(alone + s for s in best_fit_decreasing(left, low, bins) or [])]


def shard_documents(docs: DataFrame, shards: int = 40, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Deal documents into ``shards`` shards of nearly equal size, equal texts together.

    A document's ``size`` is its text's UTF-8 bytes plus 16; a null text has none and is
    grouped with empty ones. Returns one row per input row: the id, ``size``, ``text_crc32``,
    ``shard`` and ``slot``, its gapless place in the shard. A group larger than a fair share
    stays whole in a shard of its own. Repeated rows and null ids take places like any other.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("g"), F.xxhash64(F.lit(1), text).alias("h"))
    total = rows.agg(F.sum("size"), F.count("*")).first()
    bytes_all, count = int(total[0] or 0), total[1]
    groups = rows.groupBy("g", "h").agg(F.sum("size").alias("bytes"))
    large = groups.where(F.col("bytes") * LARGE > bytes_all).cache()
    bundle = F.pmod("g", F.lit(BUNDLES)).cast("int")
    small = groups.where(F.col("bytes") * LARGE <= bytes_all).groupBy(bundle.alias("bundle")).agg(F.sum("bytes").alias("bytes"))
    items = [(r.bytes, r.g, r.h, None) for r in large.collect()] + [(r.bytes, 0, 0, r.bundle) for r in small.collect()]
    large.unpersist()
    items.sort(key=lambda x: (-x[0], x[1], x[2], x[3] or 0))
    where = [(*item[1:], shard) for item, shard in zip(items, pack_evenly([x[0] for x in items], shards))]
    # both tables have a fixed largest size, so that they can be broadcast
    alone = spark.createDataFrame([(g, h, s) for g, h, b, s in where if b is None], "g long, h long, own int")
    bundled = spark.createDataFrame([(b, s) for _, _, b, s in where if b is not None], "bundle int, shared int")
    dealt = (rows.withColumn("bundle", bundle).join(F.broadcast(alone), ["g", "h"], "left")
             .join(F.broadcast(bundled), "bundle", "left")
             .select("id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard"),
                     F.pmod(F.xxhash64("id", "text_crc32"), F.lit(max(1, count // (shards * SLOT_ROWS) + 1))).alias("part")))
    parts = dealt.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "text_crc32"))
    return (dealt.withColumn("place", place).join(parts, ["shard", "part"])
            .select(F.col("id").alias(id_column), "size", "text_crc32", "shard",
                    (F.col("first") + F.col("place") - 1).alias("slot")))
