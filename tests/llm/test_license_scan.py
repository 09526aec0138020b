"""Notices are found wherever their words stand in a row, and expressions mean what they say."""

from __future__ import annotations

import random
import re

import pytest

from flowmetrics.llm.license_scan import NOTICES, evaluate_expression, scan_licenses


def plain_notices(text):
    """Compares every phrase with every run of words."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [(i, phrase) for phrase in NOTICES for i in range(len(words))
             if words[i : i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


@pytest.mark.parametrize("expression, restriction, licenses", [
    ("mit", 0.1, {"mit"}),
    ("gpl-2.0-only or mit", 0.1, {"gpl", "mit"}),
    ("gpl-2.0-only or mit and all-mine-1.0", 0.7, {"gpl", "mit", "all-mine"}),
    ("(gpl-2.0-only or mit) and all-mine-1.0", 0.9, {"gpl", "mit", "all-mine"}),
    ("gpl-2.0+ with classpath-exception-2.0 or agpl-3.0", 0.35, {"gpl", "agpl"}),
    ("((cc0-1.0 and (apache-2.0)) and gpl-3.0-or-later) */", 0.7, {"cc0", "apache", "gpl"}),
    ("mit or", 0.1, {"mit"}),
    ("gpl-3.0 and (", 0.7, {"gpl"}),
    ("mit and (gpl-3.0 or agpl-3.0 and", 0.7, {"mit", "gpl", "agpl"}),
    ("mit) and gpl-3.0", 0.1, {"mit"}),
    ("bsd-3-clause copyright somebody", 0.1, {"bsd"}),
])
def test_expressions(expression, restriction, licenses):
    terms = evaluate_expression(expression)
    assert terms.restriction == pytest.approx(restriction) and terms.licenses == licenses


def test_expressions_without_a_license():
    assert [evaluate_expression(x) for x in ("", "and mit", ")", "((", "*/")] == [None] * 5


def test_notices_match_a_plain_search(spark):
    # made-up texts from parts of notices
    rng = random.Random(3)
    parts = ["CC", "BY", "by", "-NC", "cc", "all", "rights", "Reserved", "general", "Public", "license", "lesser", "é",
             "0", "\n", "\x00", "_", "İ", "mit", "cc by", "All Rights Reserved."]
    texts = [None, "", "...", "all rights reserved " * 50_000] + [
        "".join(rng.choice(parts) + rng.choice([" ", "", "-", " ", " . "]) for _ in range(rng.randint(1, 60)))
        for _ in range(300)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "MIT License", "x", 1), (1, "", "x", 1)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, licenses string, id int")).collect()
    assert len(found) == len(rows)
    for row, (doc_id, text, _, _) in zip(sorted(found, key=lambda r: (r.doc_id is None, r.doc_id)),
                                         sorted(rows, key=lambda r: (r[0] is None, r[0]))):
        got = row.n_words, sorted((n.word, n.phrase) for n in row.notices)
        want = (150_000, [(i, "all rights reserved") for i in range(0, 150_000, 3)]) if doc_id == 3 else plain_notices(text)
        assert got == want and row.doc_id == doc_id


def test_tags_in_a_text(spark):
    rows = [(1, "é // SPDX-License-Identifier: GPL-2.0-only OR MIT\nint x; // Apache License"),
            (2, "/* SPDX-License-Identifier : (Apache-2.0 AND MIT) */ SPDX-License-Identifier: LicenseRef-Own"),
            (3, "The SPDX License Identifier is a tag."), (4, "Licensed under CC BY-NC 4.0.")]
    found = {r.doc_id: (r.licenses, r.restriction)
             for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (["apache", "gpl", "mit"], 0.1), 2: (["apache", "licenseref-own", "mit"], 0.9),
                     3: ([], 0.0), 4: (["cc-by", "cc-by-nc"], 0.9)}


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
