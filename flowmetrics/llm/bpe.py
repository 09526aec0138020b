"""Byte-level BPE over texts of any length, by a tree of joins.

A text is encoded in halves, down to short leaves, and neighbours are joined by
encoding a window around their border again. The window grows until it begins and
ends where a word is followed by white space: the split pattern always cuts there,
whatever stands further off, so tokens outside the window cannot change. Encoded
stretches so form a monoid, and any tree of joins gives the ids of the whole text.
Decoding joins the bytes of the halves in the same way.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabularies split a text before merging: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 4096
WINDOW = 64
# white space by Unicode; some control characters count only for Python, and are left out
_CUT = re.compile(r"(?<=[^\s\x1c-\x1f\x85])(?=[ \n\t\r])")


class TreeEncoder:
    def __init__(self, ranks: bytes, leaf: int = LEAF, window: int = WINDOW):
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
        self._lengths = np.zeros(max(merges.values()) + 1, np.int64)
        for token, rank in merges.items():
            self._lengths[rank] = len(token)
        self._leaf, self._window = leaf, window

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._bpe.encode_ordinary(text), np.uint32)

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self._leaf:
            return self._ids(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def _join(self, text: str, border: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        begin, end, reach = 0, len(text), self._window
        while reach < len(text):
            cuts = [m.start() for m in _CUT.finditer(text, max(0, border - reach), min(len(text), border + reach))]
            before = [c for c in cuts if c < border]
            after = [c for c in cuts if c > border]
            begin, end = before[-1] if before else 0, after[0] if after else len(text)
            if (before or reach >= border) and (after or reach >= len(text) - border):
                break
            reach *= 2
        bytes_before = len(text[begin:border].encode())
        bytes_after = len(text[border:end].encode())
        kept_left = len(left) - self._tokens(left[::-1], bytes_before)
        kept_right = self._tokens(right, bytes_after)
        return np.concatenate([left[:kept_left], self._ids(text[begin:end]), right[kept_right:]])

    def _tokens(self, ids: np.ndarray, size: int) -> int:
        """How many of the first tokens make up ``size`` bytes."""
        return int(np.searchsorted(np.cumsum(self._lengths[ids[:size]]), size, side="left")) + 1 if size else 0

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self._leaf:
            return self._bpe.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def read_ranks(path: str) -> bytes:
    """A vocabulary's rank file, read where the job is submitted; tasks get its content."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text, without special tokens.

    Returns the id, ``n_tokens`` and ``ids`` (unsigned 32-bit little-endian integers end
    to end). A null text has no tokens; repeated rows and null ids are kept as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches):
        encoder = TreeEncoder(shared.value)
        for batch in batches:
            ids = [encoder.encode(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())], names=["id", "n_tokens", "ids"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"id {kind}, n_tokens long, ids binary").withColumnRenamed("id", id_column)


def decode_tokens(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that the column ``ids`` stands for (null for null); a
    column of that name is replaced."""
    encoded = encoded.drop("decoded")
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    schema = encoded.withColumn("decoded", F.lit(b"")).schema
    schema["decoded"].nullable = True

    def decode(batches):
        encoder = TreeEncoder(shared.value)
        for batch in batches:
            ids = batch.column("ids").to_pylist()
            decoded = [None if x is None else encoder.decode(np.frombuffer(x, "<u4")) for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, schema)
