"""Meeting of equal text windows at anchors chosen from their content.

The windows of a document that share an anchor travel as one row. Rows equal in
anchor and content are copies of each other; an anchor whose rows differ stays
open, since single windows of those rows may still be equal.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowmetrics.llm.hashing import mix, winnowed_runs

_ALONE, _COPIED, _SETTLED = 0, 1, 2
_RUNS = "doc long, start int, windows int, anchor long, content long, state byte"
_MET = "doc long, start int, windows int, anchor long, repeated boolean, open boolean"


def longs(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64, copy=False)


def _new(*keys: np.ndarray) -> np.ndarray:
    """Where a sorted row differs from the row before it in any key."""
    return np.r_[True, np.logical_or.reduce([k[1:] != k[:-1] for k in keys])][: len(keys[0])]


def _settle_copies(doc, start, windows, anchor, content):
    """Settle the rows that copy an earlier row of the same batch, neighbours
    joined, so that a very common text sends few rows to its anchors' tasks."""
    order = np.lexsort((start, doc, content, anchor))
    doc, start, windows, anchor, content = (x[order] for x in (doc, start, windows, anchor, content))
    first = _new(anchor, content)
    leader = np.flatnonzero(first)[np.cumsum(first) - 1]
    copy = (doc != doc[leader]) | (start != start[leader])
    state = np.full(len(doc), _ALONE, np.int8)
    state[leader[copy]] = _COPIED
    order = np.lexsort((start[copy], doc[copy]))
    at, begin, length = (x[copy][order] for x in (doc, start, windows))
    apart = _new(at, begin - np.r_[0, np.cumsum(length)[:-1]][: len(at)])
    length = np.bincount(np.cumsum(apart) - 1, length).astype(np.int64)
    at, begin = at[apart], begin[apart]
    spread = mix(at.astype(np.uint64) * np.uint64(31) + begin.astype(np.uint64))
    rest = ~copy
    return [np.concatenate(x) for x in (
        (doc[rest], at), (start[rest], begin), (windows[rest], length), (anchor[rest], spread),
        (content[rest], np.zeros(len(at), np.uint64)), (state[rest], np.full(len(at), _SETTLED, np.int8)))]


def anchored_runs(texts: DataFrame, codes: Callable, window: int, gram: int) -> DataFrame:
    """One row per run of windows that share an anchor. ``texts`` has an integer
    id and a text; ``codes`` turns a text column into token codes end to end and
    each row's offsets in them."""
    def runs(batches):
        for batch in batches:
            ids = longs(batch.column(0))
            found = list(winnowed_runs(*codes(batch.column(1)), window, gram))
            if not sum(len(x[0]) for x in found):
                continue
            doc, start, count, anchor, content = map(np.concatenate, zip(*found))
            doc, start, count, anchor, content, state = _settle_copies(ids[doc], start, count, anchor, content)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)),
                 pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(state)],
                names=["doc", "start", "windows", "anchor", "content", "state"])

    return texts.mapInArrow(runs, _RUNS)


def meet_at_anchors(runs: DataFrame, first_too: bool = False) -> DataFrame:
    """The rows that are ``repeated`` as a whole (copies of an earlier row, and with
    ``first_too`` the earliest row as well), and one row of each content where an
    anchor has several (``open``). Rows of one position are one occurrence.

    Reads sorted rows as a stream and carries one row from batch to batch,
    however large a group is.
    """
    names = ["doc", "start", "windows", "anchor", "repeated", "open"]

    def out(rows, picked, repeated, is_open):
        doc, start, windows, anchor = (x[picked] for x in rows[:4])
        flag = lambda x: pa.array(np.broadcast_to(x, len(doc)).copy())
        return pa.RecordBatch.from_arrays(
            [pa.array(doc), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)),
             pa.array(anchor), flag(repeated), flag(is_open)], names=names)

    def meet(batches):
        held, held_open = None, False
        for batch in batches:
            rows = [longs(batch.column(i)) for i in range(6)]
            settled = rows[5] == _SETTLED
            yield out(rows, settled, True, False)
            rows = [x[~settled] for x in rows]
            if not len(rows[0]):
                continue
            if held is not None:
                rows = [np.concatenate([h, r]) for h, r in zip(held, rows)]
            doc, start, _, anchor, content, state = rows
            first = _new(anchor, content)
            firsts, group = np.flatnonzero(first), np.cumsum(first) - 1
            copy = (doc != doc[firsts[group]]) | (start != start[firsts[group]])
            yield out(rows, copy, True, False)
            copied = np.bincount(group, copy | (state == _COPIED)) > 0
            meets = anchor[firsts[1:]] == anchor[firsts[:-1]]
            is_open = np.r_[held_open, meets] | np.r_[meets, False]
            told = (is_open | (copied & first_too))[:-1]
            yield out(rows, firsts[:-1][told], (copied & first_too)[:-1][told], is_open[:-1][told])
            held, held_open = [x[firsts[-1:]] for x in rows], bool(is_open[-1])
            held[5] = np.where(copied[-1:], _COPIED, _ALONE)
        if held is not None:
            copied = first_too and held[5][0] == _COPIED
            if held_open or copied:
                yield out(held, np.array([0]), copied, held_open)

    return (runs.repartition("anchor").sortWithinPartitions("anchor", "content", "doc", "start")
            .mapInArrow(meet, _MET))
