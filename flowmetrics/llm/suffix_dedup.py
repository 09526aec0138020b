"""Exact substring de-duplication by a depth-limited radix sort of suffixes.

Suffixes are ordered only through their first ``window`` bytes, by
most-significant-digit passes; suffixes that are still equal after the last
digit start a repeated window. The first digit is a suffix's anchor, a gram
chosen from the window's own content, so equal windows always meet. Neighbouring
suffixes under one anchor travel as one row, about one row per 40 bytes:

1. Rows equal in everything they cover are copies; all but the earliest are
   repeated as a whole, first within a batch of documents, then over all. Anchors with a single row left are done.
2. Where one anchor has rows that differ, at the edges of copied passages, the
   rows' bytes are fetched and the passes go on, eight bytes a digit, dropping
   suffixes that have become unique after every pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmetrics.llm.anchors import anchored_runs, longs, meet_at_anchors
from flowmetrics.llm.hashing import byte_codes, text_bytes
from flowmetrics.llm.storage import stored

#: Bytes of window content sorted at once; a larger anchor group is sorted whole.
_SORT_BYTES = 8 << 20


def _bytes_end_to_end(texts: pa.Array):
    data, offsets = text_bytes(texts)
    return byte_codes(data), offsets


def _pieces(window: int):
    """The bytes that each open row's suffixes cover."""
    def pieces(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            marks = batch.column("marks")
            counts = marks.value_lengths().to_numpy(zero_copy_only=False)
            flat = marks.flatten()
            start, suffixes = longs(flat.field("start")), longs(flat.field("windows"))
            begin = np.repeat(offsets[:-1], counts) + start
            raw = data.tobytes()
            ids = np.repeat(longs(batch.column("doc")), counts)
            for at in range(0, len(start), 20_000):
                part = slice(at, at + 20_000)
                ends = begin[part] + suffixes[part] + window - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[part]), flat.field("start")[part], flat.field("windows")[part],
                     flat.field("anchor")[part],
                     pa.array([raw[a:b] for a, b in zip(begin[part].tolist(), ends.tolist())], pa.binary())],
                    names=["doc", "start", "windows", "anchor", "piece"])

    return pieces


def _radix_passes(doc, start, suffixes, anchor, pieces: list[bytes], window: int):
    """Suffixes equal to an earlier one through ``window`` bytes, as runs
    (document, start, number of suffixes)."""
    order = np.lexsort((start, doc, anchor))
    doc, start, suffixes, anchor = doc[order], start[order], suffixes[order], anchor[order]
    pieces = [pieces[i] for i in order]
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    digits = np.frombuffer(b"".join(pieces) + bytes(8), np.uint8).astype(np.uint64)
    for span in (1, 2, 4):  # big-endian value of the eight bytes from every place on
        digits = (digits[:-span] << np.uint64(8 * span)) | digits[span:]
    row = np.repeat(np.arange(len(doc)), suffixes)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(suffixes) - suffixes, suffixes)
    at = (np.cumsum(lengths) - lengths)[row] + nth
    group = np.cumsum(np.r_[False, anchor[1:] != anchor[:-1]])[row]
    alive = np.arange(len(row))
    for depth in [*range(0, window - 7, 8), *([window - 8] if window % 8 else [])]:
        digit = digits[at[alive] + depth]
        order = np.lexsort((digit, group))  # stable: equal suffixes stay in order of position
        alive, digit, group = alive[order], digit[order], group[order]
        group = np.cumsum(np.r_[False, (digit[1:] != digit[:-1]) | (group[1:] != group[:-1])])
        shared = np.bincount(group, minlength=1)[group] > 1 if len(group) else np.zeros(0, bool)
        alive, group = alive[shared], group[shared]
        if not len(alive):
            break
    repeated = np.zeros(len(row) + 1, bool)
    if len(alive):
        first = np.r_[True, group[1:] != group[:-1]]
        leader = alive[np.flatnonzero(first)[np.cumsum(first) - 1]]
        place = start[row] + nth
        repeated[alive] = (doc[row[alive]] != doc[row[leader]]) | (place[alive] != place[leader])
    begins = repeated[:-1] & np.r_[True, ~repeated[:-2] | (row[1:] != row[:-1])][: len(row)]
    at = np.flatnonzero(begins)
    run = np.cumsum(begins)[repeated[:-1]] - 1
    return doc[row[at]], start[row[at]] + nth[at], np.bincount(run, minlength=len(at))


def _later_digits(window: int):
    schema = pa.schema([("doc", pa.int64()), ("start", pa.int32()), ("windows", pa.int32())])

    def sort_groups(table: pa.Table):
        columns = [longs(table.column(x).combine_chunks()) for x in ("doc", "start", "windows", "anchor")]
        doc, start, count = _radix_passes(*columns, table.column("piece").to_pylist(), window)
        return pa.RecordBatch.from_arrays(
            [pa.array(doc), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))], schema=schema)

    def passes(batches):
        waiting = []
        for batch in batches:
            waiting.append(batch)
            if sum(x.nbytes for x in waiting) < _SORT_BYTES:
                continue
            table = pa.Table.from_batches(waiting)
            anchors = longs(table.column("anchor").combine_chunks())
            cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
            if cut:
                yield sort_groups(table.slice(0, cut))
            waiting = table.slice(cut).to_batches()
        if waiting:
            yield sort_groups(pa.Table.from_batches(waiting))

    return passes


def _without(window: int, as_text: bool):
    """Cut every byte covered by a repeated window out of the texts."""
    def cut(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            marks, raw = batch.column("marks"), data.tobytes()
            ends = np.cumsum(marks.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            flat = longs(marks.flatten())
            kept, removed, spans = [], [], []
            for i in range(len(batch)):
                text = raw[offsets[i] : offsets[i + 1]]
                own = np.sort(flat[ends[i - 1] if i else 0 : ends[i]])
                if not len(own):
                    kept.append(text), removed.append(0), spans.append(0)
                    continue
                begin = own >> 32
                reach = np.maximum.accumulate(begin + (own & 0xFFFFFFFF) + window - 1)
                apart = np.r_[True, begin[1:] > reach[:-1]]
                lefts, rights = begin[apart], reach[np.r_[apart[1:], True]]
                keep = zip([0, *rights.tolist()], [*lefts.tolist(), len(text)])
                kept.append(b"".join(text[a:b] for a, b in keep))
                removed.append(len(text) - len(kept[-1])), spans.append(len(lefts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"),
                 pa.array([x.decode("utf-8", "ignore") for x in kept]) if as_text else pa.array(kept, pa.binary()), pa.array(np.diff(offsets)),
                 pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                names=["document", "kept", "n_bytes", "n_removed", "n_spans"])

    return cut


def remove_repeated_bytes(docs: DataFrame, window: int = 100, id_column: str = "doc_id",
                          text_column: str = "text", as_text: bool = False) -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that also starts
    earlier: in a document of smaller id, or earlier in the same document.

    Returns one row per input row: ``document`` (its other columns as a struct,
    so their names cannot clash), ``kept`` (the remaining bytes, or with
    ``as_text`` a string without the characters that were cut in two), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed stretches). Ids are integers.
    A null text counts as empty; texts shorter than the window stay whole; rows
    that repeat an id and its text get the same result and do not repeat each
    other; a row without an id takes no part and stays whole.
    """
    if window < 16:
        raise ValueError("window must be at least 16 bytes")
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    present = texts.where("doc IS NOT NULL")
    runs = anchored_runs(present, _bytes_end_to_end, window, max(8, window // 4))
    first = stored(meet_at_anchors(runs), "repeated_suffixes")
    marks = first.where("open").groupBy("doc").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("marks"))
    edges = (present.join(marks, "doc")
             .mapInArrow(_pieces(window), "doc long, start int, windows int, anchor long, piece binary")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_later_digits(window), "doc long, start int, windows int"))
    repeats = (first.where("repeated").select("doc", "start", "windows").unionByName(edges)
               .groupBy("doc")
               .agg(F.collect_list(F.shiftleft(F.col("start").cast("long"), 32) + F.col("windows")).alias("marks")))
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_column])
    rows = docs.select(others.alias("document"), F.col(id_column).cast("long").alias("doc"),
                       F.col(text_column).alias("text"))
    schema = T.StructType([rows.schema["document"], T.StructField("kept", T.StringType() if as_text else T.BinaryType())]
                          + [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")])
    return (rows.join(repeats, "doc", "left").select("document", "text", "marks")
            .mapInArrow(_without(window, as_text), schema))
