"""Licence notices and licence expressions in texts, and how far they restrict use.

One Aho-Corasick automaton over the text's words finds every notice phrase and every
``SPDX-License-Identifier`` tag in a single pass. The expression behind a tag is read by
a shunting-yard parser, which evaluates it as it goes.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.terms import split_terms

#: Notice phrases, as words in lower case, and the licence that each stands for.
NOTICES = {
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "apache license": "apache",
    "mit license": "mit",
    "bsd license": "bsd",
    "all rights reserved": "reserved",
}
#: How far a licence restricts use, from 0 (not at all) to 1 (no use granted).
RESTRICTION = {
    "cc0": 0.0, "unlicense": 0.0,
    "mit": 0.1, "bsd": 0.1, "isc": 0.1, "zlib": 0.1, "apache": 0.1,
    "cc-by": 0.2,
    "cc-by-sa": 0.4,
    "lgpl": 0.5, "mpl": 0.5, "epl": 0.5,
    "gpl": 0.7, "agpl": 0.8,
    "cc-by-nc": 0.9, "cc-by-nd": 0.9, "cc-by-nc-sa": 0.9, "cc-by-nc-nd": 0.9,
    "reserved": 1.0,
}
#: For licences that the table does not know.
_UNKNOWN = 0.9
_TAG = "spdx license identifier"
_TAG_VALUE = re.compile(rb"\s*:([^\r\n]*)")
_WORD = re.compile(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
_TOKEN = re.compile(r"[()]|[a-z0-9.:+-]*[a-z0-9+]")
_STRENGTH = {"or": 1, "and": 2, "with": 3}


class Terms(NamedTuple):
    """What an expression asks for: its restriction, and the licences that it names."""

    restriction: float
    licenses: frozenset[str]


def _license(identifier: str) -> Terms:
    """The licence of an identifier, whatever its version: ``gpl-2.0-only`` is ``gpl``."""
    family = re.split(r"-v?\d|\+", identifier)[0] or identifier
    return Terms(RESTRICTION.get(family, _UNKNOWN), frozenset([family]))


def _combine(operator: str, left: Terms, right: Terms) -> Terms:
    if operator == "with":  # an exception takes part of the restriction back
        return Terms(left.restriction / 2, left.licenses)
    weigh = max if operator == "and" else min
    return Terms(weigh(left.restriction, right.restriction), left.licenses | right.licenses)


def evaluate_expression(text: str) -> Terms | None:
    """The terms of a licence expression in lower case: all parts of an ``and`` apply,
    of an ``or`` the freest; ``with`` binds most tightly, then ``and``.

    Reading stops where the text no longer continues the expression. An operator without
    a second operand is ignored, and open parentheses close at the end. None without a
    licence."""
    values, operators, wants_license = [], [], True

    def reduce(strength: int) -> None:
        while operators and operators[-1] != "(" and _STRENGTH[operators[-1]] >= strength:
            right, left = values.pop(), values.pop()
            values.append(_combine(operators.pop(), left, right))

    for token in _TOKEN.findall(text):
        if wants_license:
            if token == "(":
                operators.append(token)
            elif token == ")" or token in _STRENGTH:
                break
            else:
                values.append(_license(token))
                wants_license = False
        elif token in _STRENGTH:
            reduce(_STRENGTH[token])
            operators.append(token)
            wants_license = True
        elif token == ")" and "(" in operators:
            reduce(0)
            operators.pop()
        else:
            break
    while wants_license and operators:  # nothing followed these
        wants_license = operators.pop() == "("
    while operators:
        reduce(0)
        if operators:
            operators.pop()
    return values[0] if values else None


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in [*NOTICES.items(), (_TAG, None)]:
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def _expressions(data: bytes, tags: list[int]) -> list[Terms]:
    """The terms behind tags, given as the numbers of the words at which they begin."""
    ends = np.fromiter((m.end() for m in _WORD.finditer(data.lower())), np.int64)
    found = []
    for tag in tags:
        end = int(ends[tag + 2])
        line = _TAG_VALUE.match(data, end)
        terms = evaluate_expression(line[1].decode("latin-1").lower()) if line else None
        if terms:
            found.append(terms)
    return found


def _scan(text: str | None, automaton: ahocorasick.Automaton) -> dict:
    words = split_terms(text)
    # one character per byte, so that places are byte offsets
    line = f" {b' '.join(words).decode('latin-1')} "
    hits = [(end - len(phrase) - 1, phrase, label) for end, (phrase, label) in automaton.iter(line)]
    if not hits:
        return {"n_words": len(words), "notices": [], "licenses": [], "restriction": 0.0}
    gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    places = np.searchsorted(gaps, [start for start, _, _ in hits]).tolist()
    notices = [{"word": at, "phrase": phrase, "license": label}
               for at, (_, phrase, label) in zip(places, hits) if label]
    tags = [at for at, (_, _, label) in zip(places, hits) if not label]
    terms = _expressions(text.encode("utf-8", "surrogatepass"), tags) if tags else []
    licenses = {n["license"] for n in notices}.union(*(t.licenses for t in terms))
    return {"n_words": len(words), "notices": notices, "licenses": sorted(licenses), "restriction": max(
        [RESTRICTION[n["license"]] for n in notices] + [t.restriction for t in terms], default=0.0)}


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence notices and expressions of every whole text.

    Words are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are
    folded. Returns the id, ``n_words``, ``notices`` (every place of every phrase: its
    first word's number from 0, the phrase and its licence), ``licenses`` (distinct ones
    of notices and expressions, sorted) and ``restriction``, the greatest of all terms
    found, since all of them apply: 0 without any. A null text has no words; repeated
    rows and null ids are kept as they are, and other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    notice = pa.struct([("word", pa.int64()), ("phrase", pa.string()), ("license", pa.string())])

    def scan(batches):
        automaton = _automaton()
        for batch in batches:
            found = [_scan(text.as_py(), automaton) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([f[name] for f in found], kind) for name, kind in [
                    ("n_words", pa.int64()), ("notices", pa.list_(notice)), ("licenses", pa.list_(pa.string())),
                    ("restriction", pa.float64())]]], names=["id", "n_words", "notices", "licenses", "restriction"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(scan, f"""id {kind}, n_words long, notices array<struct<word: long, phrase: string,
        license: string>>, licenses array<string>, restriction double""").withColumnRenamed("id", id_column)
