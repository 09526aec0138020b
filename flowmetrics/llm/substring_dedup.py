"""Removal of word passages that occur more than once, by seed and extend.

Seeds are winnowed anchors: every window of ``window`` words selects one short
gram of its own, so two equal windows always share a seed. Occurrences of a seed
meet in one place and are extended to both sides together:

1. Occurrences whose surroundings agree as far as any window can reach are
   repeated as a whole.
2. Where surroundings differ, every way of extending the seed to a full window
   (so many words to the left, the rest to the right) is compared by a hash of
   the words gained; no pairs are formed, however many documents share a seed.

Extended matches that touch join into maximal repeats when they are cut out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmetrics.llm.anchors import anchored_runs, longs, meet_at_anchors
from flowmetrics.llm.hashing import split_words, window_hashes, word_codes
from flowmetrics.llm.storage import stored

_GROUP_BYTES = 8 << 20


def _words_end_to_end(texts: pa.Array):
    codes, lengths = [np.empty(0, np.uint64)], [0]
    for text in texts:
        codes.append(word_codes(split_words(text.as_py())))
        lengths.append(len(codes[-1]))
    return np.concatenate(codes), np.cumsum(lengths)


def _extensions(window: int):
    """For every open occurrence, a hash for each way to extend it to a window."""
    def extend(batches):
        for batch in batches:
            marks = batch.column("marks")
            ends = np.cumsum(marks.value_lengths().to_numpy(zero_copy_only=False))
            flat = marks.flatten()
            starts, counts = longs(flat.field("start")), longs(flat.field("windows"))
            hashes = []
            for i, text in enumerate(batch.column("text")):
                own = window_hashes(word_codes(split_words(text.as_py())), window).view(np.int64)
                for j in range(ends[i - 1] if i else 0, ends[i]):
                    hashes.append(own[starts[j] : starts[j] + counts[j]])
            offsets = pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(longs(batch.column("doc")), np.diff(np.r_[0, ends]))), flat.field("start"),
                 flat.field("anchor"), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(hashes)))],
                names=["doc", "start", "anchor", "extensions"])

    return extend


def _matches(batches):
    """Windows found at two places or more, over occurrences sorted by seed."""
    def compare(table: pa.Table):
        table = table.combine_chunks()
        doc, start, seed = (longs(table.column(x).combine_chunks()) for x in ("doc", "start", "anchor"))
        lists = table.column("extensions").combine_chunks()
        counts = lists.value_lengths().to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(doc)), counts)
        place = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        gained, seed, doc = longs(lists.flatten()), seed[row], doc[row]
        order = np.lexsort((place, doc, gained, seed))
        doc, place, gained, seed = doc[order], place[order], gained[order], seed[order]
        first = np.r_[True, (gained[1:] != gained[:-1]) | (seed[1:] != seed[:-1])]
        group = np.cumsum(first) - 1
        leader = np.flatnonzero(first)[group]
        apart = (doc != doc[leader]) | (place != place[leader])
        found = (np.bincount(group, apart) > 0)[group]
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[found]), pa.array(place[found].astype(np.int32)),
             pa.array(np.ones(found.sum(), np.int32))], names=["doc", "start", "windows"])

    waiting = []
    for batch in batches:
        if not len(batch):
            continue
        waiting.append(batch)
        if sum(x.nbytes for x in waiting) < _GROUP_BYTES:
            continue
        table = pa.Table.from_batches(waiting)
        seeds = longs(table.column("anchor").combine_chunks())
        cut = int(np.searchsorted(seeds, seeds[-1]))  # the last seed may go on
        if cut:
            yield compare(table.slice(0, cut))
        waiting = table.slice(cut).to_batches()
    if waiting:
        yield compare(pa.Table.from_batches(waiting))


def _without(window: int):
    def cut(batches):
        for batch in batches:
            marks = batch.column("marks")
            ends = np.cumsum(marks.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            flat = longs(marks.flatten())
            kept, total, removed = [], [], []
            for i, text in enumerate(batch.column("text")):
                words = split_words(text.as_py())
                own = flat[ends[i - 1] if i else 0 : ends[i]]
                total.append(len(words))
                if len(own):
                    steps = np.zeros(len(words) + 1, np.int64)
                    np.add.at(steps, own >> 32, 1)
                    np.add.at(steps, (own >> 32) + (own & 0xFFFFFFFF) + window - 1, -1)
                    words = [words[j] for j in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(kept), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                names=["document", "kept", "n_words", "n_removed"])

    return cut


def remove_repeated_passages(docs: DataFrame, window: int = 35, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also starts
    anywhere else, in the same document or another; every occurrence goes.

    Words are what stands between ASCII white space, unchanged. Returns one row
    per input row: ``document`` (its other columns as a struct, so their names
    cannot clash), ``kept`` (the remaining words joined by one space),
    ``n_words`` and ``n_removed``. Ids are integers. A null text counts as
    empty; texts shorter than the window stay whole; rows that repeat an id and
    its text get the same result and do not repeat each other; a row without an
    id takes no part and stays whole.
    """
    if window < 4:
        raise ValueError("window must be at least 4 words")
    present = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text")).where(
        "doc IS NOT NULL")
    seeds = anchored_runs(present, _words_end_to_end, window, max(2, window // 3))
    met = stored(meet_at_anchors(seeds, first_too=True), "repeated_passages")
    differing = met.where("open").groupBy("doc").agg(
        F.collect_list(F.struct("start", "windows", "anchor")).alias("marks"))
    extended = (present.join(differing, "doc")
                .mapInArrow(_extensions(window), "doc long, start int, anchor long, extensions array<long>")
                .repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(_matches, "doc long, start int, windows int"))
    repeats = (met.where("repeated").select("doc", "start", "windows").unionByName(extended).groupBy("doc")
               .agg(F.collect_list(F.shiftleft(F.col("start").cast("long"), 32) + F.col("windows")).alias("marks")))
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_column])
    rows = docs.select(others.alias("document"), F.col(id_column).cast("long").alias("doc"),
                       F.col(text_column).alias("text"))
    schema = T.StructType([rows.schema["document"], T.StructField("kept", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return (rows.join(repeats, "doc", "left").select("document", "text", "marks")
            .mapInArrow(_without(window), schema))
