"""Best-fit packing of documents into training sequences, under conflicts.

A sequence never holds two documents of one duplicate cluster, nor more of one
source than its share. Every open sequence carries both as bitmaps. Documents go
in from the longest to the shortest: the search starts at the tightest sequence
that still has room and moves to its successors, in order of room left, until
one has no conflict.

Documents are dealt into packing groups of about ``GROUP_ROWS``, at random over
sources and clusters, so that no source or cluster meets in one task. A group
leaves at most a few sequences unfilled.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_ROWS = 4000


def _bits(keys: list) -> list[int]:
    """A bit of its own for every key that occurs twice or more; no bit for the rest."""
    counts = defaultdict(int)
    for key in keys:
        counts[key] += 1
    place = {key: 1 << i for i, key in enumerate(k for k, n in counts.items() if n > 1)}
    return [place.get(key, 0) for key in keys]


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """The sequence of every piece, given in falling order of size, with its conflicts as bits."""
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r: some sequence has room for exactly r more tokens
    source_map, cluster_map, chosen = [], [], []
    for size, source, cluster in zip(sizes, sources, clusters):
        at, left = None, rooms >> size << size
        while left and at is None:
            low = left & -left
            room = low.bit_length() - 1
            for i, sequence in enumerate(by_room[room]):
                if not (source_map[sequence] & source or cluster_map[sequence] & cluster):
                    at = by_room[room].pop(i)
                    break
            left ^= low
        if at is None:
            at, room = len(source_map), capacity
            source_map.append(0), cluster_map.append(0)
        elif not by_room[room]:
            rooms ^= 1 << room
        source_map[at] |= source
        cluster_map[at] |= cluster
        if room > size:
            by_room[room - size].append(at)
            rooms |= 1 << (room - size)
        chosen.append(at)
    return chosen


def _pieces(text: str | None, capacity: int) -> list[tuple[int, str]]:
    """The text in stretches of at most ``capacity`` tokens, which join to the whole text.
    Tokens are words and one end mark."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    count = len(data.split()) + 1
    if count <= capacity:
        return [(count, text)]
    codes = np.frombuffer(data, np.uint8)
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    starts = np.flatnonzero(~blank & np.r_[True, blank[:-1]])
    cuts = [0, *starts[capacity::capacity].tolist(), len(data)]
    sizes = [capacity] * (len(cuts) - 2) + [count - capacity * (len(cuts) - 2)]
    if sizes[-1] > capacity:  # the end mark alone goes over
        cuts.append(len(data)), sizes.__setitem__(-1, capacity), sizes.append(1)
    return [(n, data[a:b].decode("utf-8", "surrogatepass")) for n, a, b in zip(sizes, cuts, cuts[1:])]


def pack_documents(docs: DataFrame, capacity: int = 2048, source_column: str = "source",
                   cluster_column: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack whole documents into sequences of ``capacity`` tokens (words, and an end
    mark per document).

    ``cluster_column`` names the duplicate clusters; without it, equal texts are one.
    A source may put several documents into a sequence if it holds more than its even
    share of the corpus: each takes one of the source's lanes, as many as its share of
    an average sequence. Documents longer than a sequence are cut between words.

    Returns one row per piece: the id, ``piece`` (its number in the document),
    ``sequence``, ``slot`` (place in the sequence), ``n_tokens`` and ``text``. A null text
    is an empty document of one end mark. A null source is a source, a null cluster
    conflicts with nothing; repeated rows are packed each by itself.
    """
    cluster = F.col(cluster_column) if cluster_column else F.col(text_column)
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
        F.xxhash64(F.coalesce(F.col(source_column).cast("string"), F.lit(""))).alias("source"),
        F.when(cluster.isNotNull(), F.xxhash64(cluster.cast("string"))).alias("cluster"))
    groups = max(1, -(-docs.count() // GROUP_ROWS))

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["id", "cluster"], kind="stable")
        pieces = [(n, row, i, part) for row, text in enumerate(pdf["text"])
                  for i, (n, part) in enumerate(_pieces(text, capacity))]
        pieces.sort(key=lambda x: (-x[0], x[1], x[2]))
        row = np.array([x[1] for x in pieces])
        sizes = np.array([x[0] for x in pieces])
        source = pdf["source"].to_numpy()[row]
        # lanes: documents of a source that an average full sequence would hold
        usual = capacity / sizes.mean()
        share = pd.Series(source).map(pd.Series(source).value_counts(normalize=True)).to_numpy()
        lane = np.arange(len(row)) % np.maximum(1, np.ceil(share * usual * 1.5)).astype(np.int64)
        missing = pdf["cluster"].isna().to_numpy()[row]
        clusters = [("none", i) if missing[i] else c for i, c in enumerate(pdf["cluster"].to_numpy()[row].tolist())]
        chosen = best_fit(sizes.tolist(), _bits(list(zip(source.tolist(), lane.tolist()))), _bits(clusters), capacity)
        out = pd.DataFrame({"id": pdf["id"].to_numpy()[row], "piece": [x[2] for x in pieces], "sequence": chosen,
                            "n_tokens": sizes, "text": [x[3] for x in pieces]})
        out["slot"] = out.groupby("sequence").cumcount()
        out["sequence"] += int(pdf["group"].iloc[0]) << 32
        return out

    group = F.pmod(F.xxhash64("id", F.lit(7)), F.lit(groups)).alias("group")
    return (rows.select("*", group).groupBy("group")
            .applyInPandas(pack, "id long, piece int, sequence long, slot int, n_tokens int, text string")
            .withColumnRenamed("id", id_column))
