"""Vectorised 64-bit hashes of words, bytes and runs of them, and winnowing.

A winnowed run is a stretch of consecutive windows that select the same anchor
(the smallest gram hash inside the window). The choice depends on a window's
content only, so equal windows always hang on equal anchors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_MULTIPLIER = 0x9E3779B97F4A7C15
_POSITION_BITS = 24
#: Windows handled at once: small enough for the processor's cache.
SEGMENT = 1 << 17


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over all bits (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """UTF-8 words between ASCII white space; ``lower`` folds A-Z only."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def word_codes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def byte_codes(data: bytes) -> np.ndarray:
    """One 64-bit code per byte."""
    return _BYTE_CODES[np.frombuffer(data, np.uint8)]


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive codes, built from hashes of runs whose
    length doubles, so the cost grows with log(width)."""
    size = len(codes) - width + 1
    if size < 1:
        return np.empty(0, np.uint64)
    done, length = None, 0
    block, span = codes, 1
    while True:
        power = np.uint64(pow(_MULTIPLIER, span, 1 << 64))
        if width & span:
            if done is None:
                done = block
            else:
                rest = block[length:]
                done = done[: len(rest)] * power + rest
            length += span
        if length == width:
            return mix(done[:size])
        block = block[: len(block) - span] * power + block[span:]
        span *= 2


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[: len(values) - span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and each row's offsets in them
    (a null has no bytes)."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWERED = _BYTE_CODES[[x + 32 * (65 <= x <= 90) for x in range(256)]]


def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)])


_FORWARD = (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64))
_POWERS = [_powers(x, SEGMENT) for x in _FORWARD]


def lowered_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of a text column end to end: a 64-bit hash of each, with A-Z in lower case,
    its last byte, and where each row's words begin and end. Words stand between ASCII white space."""
    data, edges = text_bytes(texts)
    codes, begins, last, at = [], [], [], 0
    while at < len(data):
        size = SEGMENT
        while at + size < len(data) and not _BLANK[data[at : at + size]].any():
            size *= 2  # a word longer than a stretch
        part = data[at : at + size]
        if at + size < len(data):
            part = part[: np.flatnonzero(_BLANK[part])[-1] + 1]
        # words begin after white space and where a row begins
        inside = np.r_[False, ~_BLANK[part], False]
        cut = inside[1:] != inside[:-1]
        row = edges[np.searchsorted(edges, at, "right") : np.searchsorted(edges, at + len(part))] - at
        joined = inside[row] & inside[row + 1]
        cut[row[joined]] = True
        starts, stops = np.flatnonzero(cut & inside[1:]), np.flatnonzero(cut & inside[:-1])
        forward, backward = _POWERS if len(part) <= SEGMENT else [_powers(x, len(part)) for x in _FORWARD]
        sums = np.r_[np.uint64(0), np.cumsum(_LOWERED[part] * forward[: len(part)])]
        codes.append(mix((sums[stops] - sums[starts]) * backward[starts]))
        begins.append(starts + at)
        last.append(part[stops - 1])
        at += len(part)
    if not codes:
        return np.empty(0, np.uint64), np.empty(0, np.uint8), np.zeros(len(edges), np.int64)
    return np.concatenate(codes), np.concatenate(last), np.searchsorted(np.concatenate(begins), edges)


def winnowed_runs(codes: np.ndarray, offsets: np.ndarray, window: int, gram: int):
    """Cut the windows of many documents into runs that share an anchor.

    ``codes`` holds the documents end to end, ``offsets`` where each begins and
    ends. Yields, for stretches of at most ``SEGMENT`` windows, five arrays with
    one entry per run: the document's index, the first window's start in the
    document, the number of windows, the anchor gram's hash, and a hash of all
    that the run covers with its place around the anchor. A run cut at a
    stretch's edge is two runs.
    """
    owners = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    mask = np.uint64((1 << _POSITION_BITS) - 1)
    for base in range(0, len(codes) - window + 1, SEGMENT):
        part = codes[base : base + SEGMENT + window - 1]
        owner = owners[base : base + len(part)]
        within = owner[: len(part) - window + 1] == owner[window - 1 :]
        grams = window_hashes(part, gram)
        ranked = (grams & ~mask) | np.arange(len(grams), dtype=np.uint64)
        anchors = (_sliding_minimum(ranked, window - gram + 1) & mask).astype(np.int64)
        owner = owner[: len(anchors)]
        new = np.ones(len(anchors) + 1, bool)
        new[1:-1] = (anchors[1:] != anchors[:-1]) | (within[1:] != within[:-1]) | (owner[1:] != owner[:-1])
        edges = np.flatnonzero(new)
        starts, counts = edges[:-1], np.diff(edges)
        inside = within[starts]
        starts, counts = starts[inside], counts[inside]
        at = anchors[starts]
        # the first and the last window of a run cover all of it
        whole = window_hashes(part, window)
        place = ((at - starts).astype(np.uint64) << np.uint64(32)) | counts.astype(np.uint64)
        content = mix(whole[starts] + mix(whole[starts + counts - 1] + mix(place)))
        document = owner[starts]
        yield document, starts + base - offsets[document], counts, grams[at], content
