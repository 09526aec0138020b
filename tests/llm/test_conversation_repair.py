"""Repairs are the cheapest, and the first by audit, among all possible edits."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from flowmetrics.llm.conversation_repair import conversation_digests, repair_conversations

WHITE = " \t\n\x0b\x0c\r"


def cheapest(rows):
    """Tries all edits of (role, must go, truncated) rows: (cost, audit, roles)."""
    best = None

    def extend(at, cost, audit, roles, inserts):
        nonlocal best
        if best and cost > best[0]:
            return
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in roles)):
            best = min(best or (cost, audit, roles), (cost, audit, roles))
        if inserts < 4:
            for role in ("user", "assistant"):
                extend(at, cost + 2, audit + "I", [*roles, (role, None)], inserts + 1)
        if at < len(rows):
            role, unfit, short = rows[at]
            extend(at + 1, cost + 3, audit + "D", roles, inserts)
            if not unfit:
                extend(at + 1, cost + short, audit + "K", [*roles, (role, at)], inserts)
                for new in ("user", "assistant"):
                    extend(at + 1, cost + 2 + short, audit + "R", [*roles, (new, at)], inserts)

    extend(0, 0, "", [], 0)
    return best


def expected(turns):
    """Plain reading of one conversation's rows (turn, role, text)."""
    rows = sorted([(t, r or "", x or "") for t, r, x in turns], key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
    facts, seen, counts = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        fault = ("blank" if not text.strip(WHITE) else "duplicate" if (role, text) in seen
                 else "truncated" if text.strip(WHITE)[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        facts.append((role, fault in ("blank", "duplicate"), fault == "truncated"))
    known = [t for t, _, _ in rows if t is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, roles = cheapest(facts)
    lines = "\n".join(f"{role}:{'' if at is None else rows[at][2]}" for role, at in roles)
    return (gaps, *counts.values(), illegal, cost, audit), hashlib.sha256(lines.encode()).hexdigest()


def made_up_conversations(seed, size):
    rng = random.Random(seed)
    texts = ["Yes.", "No", "Why?", " ", None, "Well.\t", "Go on", "Fine!"]
    roles = ["user", "assistant"] * 4 + ["system", "tool", None, ""]
    return {i: [(rng.choice([None, *range(6)]) if rng.random() < 0.3 else t, rng.choice(roles), rng.choice(texts))
                for t in range(rng.randint(1, size))] for i in range(60)}


@pytest.mark.parametrize("stretch", [1, 2, 256])
def test_repairs_match_all_possible_edits(spark, stretch):
    made = made_up_conversations(stretch, 5)
    rows = [(i, *turn, "x") for i, turns in made.items() for turn in turns]
    report, turns = repair_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, content string"), stretch)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    digests = {r.conv_id: r.sha256 for r in conversation_digests(turns).collect()}
    for i, conversation in made.items():
        counts, digest = expected(conversation)
        assert (found[i], digests.get(i, hashlib.sha256().hexdigest())) == (counts, digest), conversation
    assert len(found) == len(made)


def test_long_conversation_is_dealt_over_stretches(spark):
    # made-up turns in perfect order, but for one missing answer in the middle
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}." * 50) for i in range(3001) if i != 1501]
    report, turns = repair_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 100)
    found = report.first()
    assert (found.gaps, found.illegal, found.cost) == (1, 1, 4) and len(found.audit) == 3002
    assert turns.count() == 3002 and turns.select("stretch").distinct().count() >= 30


def test_empty_table(spark):
    report, turns = repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert report.count() == 0 and turns.count() == 0 and conversation_digests(turns).count() == 0
