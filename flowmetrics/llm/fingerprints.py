"""Document fingerprints by consistent weighted sampling.

A document is a set of words weighted by how often they occur. For every one of
``SAMPLES`` samples each word draws two gamma variables and a uniform one from its
own hash; they fix the weight levels at which the word may be sampled and how early.
The word that comes first is the sample. Two documents draw the same word at the same
level with a probability equal to their generalised Jaccard similarity, the sum of
smaller weights over the sum of larger ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.hashing import mix, split_words, word_codes

SAMPLES = 64
_STEP = np.uint64(0x9E3779B97F4A7C15)
_DRAWS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64) * _STEP)


#: Words drawn for at once: small enough for the processor's cache.
_BLOCK = 1024


def _uniforms(bits: np.ndarray, parts: int) -> list[np.ndarray]:
    """Independent numbers in (0, 1), each from 21 bits of its own."""
    cut = lambda i: ((bits >> np.uint64(21 * i)) & np.uint64(0x1FFFFF)).astype(np.float32)
    return [(cut(i) + np.float32(0.5)) * np.float32(2**-21) for i in range(parts)]


def _first_levels(codes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per word (with its weight) and sample: when it comes, as a logarithm, and a
    16-bit name of the word at its level."""
    arrival = np.empty((len(codes), SAMPLES), np.float32)
    names = np.empty((len(codes), SAMPLES), np.uint16)
    logs = np.log(weights).astype(np.float32)[:, None]
    for at in range(0, len(codes), _BLOCK):
        part = slice(at, at + _BLOCK)
        bits = mix(codes[part, None] ^ _DRAWS)
        one, two, shift = _uniforms(bits, 3)
        three, four = _uniforms(mix(bits + _STEP), 2)
        rate, size = -np.log(one * two), -np.log(three * four)
        level = np.floor(logs[part] / rate + shift)
        arrival[part] = np.log(size) - rate * (level - shift + 1)
        names[part] = (bits ^ (level.astype(np.int64).astype(np.uint64) * _STEP)) >> np.uint64(48)
    return arrival, names


def sample_signatures(texts: list[str | None]) -> list[str]:
    """A fingerprint per text: four hexadecimal digits per sample, zeros for a text without words."""
    found = [np.unique(word_codes(split_words(text, lower=True)), return_counts=True) for text in texts]
    sizes = [len(codes) for codes, _ in found]
    out = np.zeros((len(texts), SAMPLES), ">u2")
    if sum(sizes):
        # equal words of equal weight draw alike, so they draw once for all texts
        pairs = np.empty(sum(sizes), [("code", np.uint64), ("weight", np.int64)])
        pairs["code"], pairs["weight"] = (np.concatenate(x) for x in zip(*found))
        keys = mix(pairs["code"] + pairs["weight"].astype(np.uint64) * _STEP)
        _, first, place = np.unique(keys, return_index=True, return_inverse=True)
        arrival, names = _first_levels(pairs["code"][first], pairs["weight"][first])
        columns, end = np.arange(SAMPLES), 0
        for i, size in enumerate(sizes):
            own = place[end : end + size]
            end += size
            if size:
                out[i] = names[own[arrival[own].argmin(axis=0)], columns]
    return [row.tobytes().hex() for row in out]


def fingerprint_texts(docs: DataFrame, columns: dict[str, str], batch_texts: int = 1000) -> DataFrame:
    """Add a fingerprint for each text column: ``columns`` maps text columns to new names.

    The text columns themselves are left out of the result, and a column that already
    has a new name is replaced. Words are what stands
    between ASCII white space, A-Z in lower case. Null and blank texts share one
    fingerprint of zeros; equal texts have equal fingerprints.
    """
    rest = [c for c in docs.columns if c not in columns and c not in columns.values()]
    schema = docs.select(*[F.col(f"`{c}`") for c in rest], *[F.lit("").cast("string").alias(n) for n in columns.values()]).schema

    def sign(batches):
        for batch in batches:
            for at in range(0, len(batch), batch_texts):
                part = batch.slice(at, batch_texts)
                # together, so that words which the columns share draw once
                found = sample_signatures([x for text in columns for x in part.column(text).to_pylist()])
                signed = [pa.array(found[i * len(part) : (i + 1) * len(part)], pa.string()) for i in range(len(columns))]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), *signed], names=schema.names)

    return docs.mapInArrow(sign, schema)


def likeness(a: str, b: str) -> Column:
    """The share of equal samples of two fingerprint columns: an estimate of the
    similarity with a standard error of at most 0.0625."""
    same = lambda i: (F.substring(a, i, F.lit(4)) == F.substring(b, i, F.lit(4))).cast("int")
    places = F.sequence(F.lit(1), F.lit(4 * SAMPLES - 3), F.lit(4))
    return F.aggregate(F.transform(places, same), F.lit(0), lambda total, x: total + x) / F.lit(float(SAMPLES))
