"""The cheapest edits that turn damaged conversations into well-formed ones.

A well-formed conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn. Each row can be kept, given another role or deleted, and
an empty turn can be inserted before it. The repair is a weighted deduction: an item says
that the first rows of a stretch are repaired and which role may follow, and an edit
derives the next item from it. Items leave an agenda in the order of (cost, audit), the
audit being the edits' initials. No edit makes an item lighter, so the first derivation
of an item that leaves the agenda is its lightest, and equal costs go to the least audit.

Long conversations are cut into stretches of bounded length, repaired in parallel from
every role that may precede them. The repairs of the stretches are premises too: joined
in order, they derive the items of the whole conversation up to the goal.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.storage import stored

#: What a repaired beginning can be followed by: the role's initial and the state it leads to.
#: 0 is the empty beginning, 1 follows a system turn, 2 a user's and 3 an assistant's.
_FOLLOWING = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: Inserts that complete a conversation which stops in a state.
_COMPLETION = ("", "II", "I", "")
_RETAG, _DELETE, _INSERT, _TRUNCATED = 2, 3, 2, 1
#: No state is further than this from the lightest one: inserts or a deletion lead over.
_SPREAD = 4
_SPACE = " \t\n\x0b\x0c\r"
_ROLES = {"u": "user", "a": "assistant"}


class Repaired(NamedTuple):
    report: DataFrame
    turns: DataFrame


def lightest_repairs(rows: list[tuple[str, bool, bool]], entry: int) -> dict[int, tuple[int, str]]:
    """The lightest repair of ``rows`` from the state ``entry`` to every state in which
    it can usefully end, as (cost, audit). A row is its role's initial, whether it has to
    go, and whether it is truncated. Nothing is inserted behind the last row."""
    agenda, final, ends, limit = [(0, "", 0, entry)], set(), {}, None
    while agenda:
        cost, audit, at, state = heappop(agenda)
        if limit is not None and cost > limit:
            break
        if (at, state) in final:
            continue
        final.add((at, state))
        if at == len(rows):
            ends[state] = cost, audit
            limit = cost + _SPREAD if limit is None else limit
            continue
        initial, unfit, truncated = rows[at]
        heappush(agenda, (cost + _DELETE, audit + "D", at + 1, state))
        for role, following in _FOLLOWING[state].items():
            if role in _ROLES:
                heappush(agenda, (cost + _INSERT, audit + "I", at, following))
            if unfit:
                continue
            if role == initial:
                heappush(agenda, (cost + _TRUNCATED * truncated, audit + "K", at + 1, following))
            elif role in _ROLES:
                heappush(agenda, (cost + _RETAG + _TRUNCATED * truncated, audit + "R", at + 1, following))
    return ends


def join_repairs(stretches: list[dict[int, dict[int, tuple[int, str]]]]) -> tuple[int, list[tuple[int, str]]]:
    """The lightest way through consecutive stretches, each given as its repairs by entry
    and end: the cost, and every stretch's entry and audit.

    Audits of one stretch never begin with one another, as all of them end with a row's
    edit. So the audits up to a border compare by the order of those before the stretch,
    then by the stretch's own."""
    reached, back = {0: (0, 0)}, []  # state -> cost, place among the audits so far
    for repairs in stretches:
        found = {}
        for entry, (cost, place) in reached.items():
            for end, (more, audit) in repairs[entry].items():
                item = cost + more, place, audit, entry
                if end not in found or item < found[end]:
                    found[end] = item
        order = sorted({item[1:3] for item in found.values()})
        reached = {end: (item[0], order.index(item[1:3])) for end, item in found.items()}
        back.append(found)
    cost, _, state = min((cost + _INSERT * len(_COMPLETION[state]), place, state)
                         for state, (cost, place) in reached.items())
    path, audit_end = [], _COMPLETION[state]
    for found in reversed(back):
        _, _, audit, entry = found[state]
        path.append((entry, audit + audit_end))
        state, audit_end = entry, ""
    return cost, path[::-1]


def _rows_in_order(batches):
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _cut(size: int):
    """Cut ordered rows into stretches of at most ``size`` rows of one conversation."""
    turn = pa.struct([("turn", pa.int64()), ("content", pa.binary())])
    repair = pa.struct([("entry", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
    kinds = {"conv_id": None, "stretch": pa.int64(), "rows": pa.list_(turn), "roles": pa.list_(pa.string()),
             "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(), "repairs": pa.list_(repair)}

    def summary(conv_id, stretch, first, rows):
        facts = [(initial, blank or again, short) for _, _, initial, blank, short, again in rows]
        repairs = [{"entry": entry, "end": end, "cost": cost, "audit": audit}
                   for entry in ([0] if first else range(4))
                   for end, (cost, audit) in lightest_repairs(facts, entry).items()]
        return {
            "conv_id": conv_id, "stretch": stretch, "rows": [{"turn": r[0], "content": r[1]} for r in rows],
            "roles": [r[2] for r in rows], "blank": sum(r[3] for r in rows),
            "duplicate": sum(r[5] and not r[3] for r in rows),
            "truncated": sum(r[4] and not r[3] and not r[5] for r in rows), "repairs": repairs}

    def cut(batches):
        number = TaskContext.get().partitionId() << 32
        kind, conv_id, before, rows, out, begun = None, None, None, [], [], False

        def emit():
            schema = pa.schema([(name, kind if name == "conv_id" else t) for name, t in kinds.items()])
            return pa.RecordBatch.from_pylist(out, schema=schema)

        def typed():
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field("conv_id").type
                yield batch

        for owner, at, _, _, content, initial, blank, short, first_at in _rows_in_order(typed()):
            if rows and (owner != conv_id or len(rows) == size):
                # a conversation may have begun in the partition before
                out.append(summary(conv_id, number, begun, rows))
                begun, rows, number = owner != conv_id, [], number + 1
                if len(out) >= 1000:
                    yield emit()
                    out = []
            conv_id = owner
            # copies of one turn lie side by side
            again = (owner, at, content) == before or (first_at is not None and at != first_at["turn"])
            before = owner, at, content
            rows.append((at, content, initial, blank, short, again))
        if rows:
            out.append(summary(conv_id, number, begun, rows))
        if out:
            yield emit()

    return cut


def _joined(batches):
    """Find the way through each conversation's stretches; its report stands in the row
    of its last stretch."""
    kind, whole = None, []

    def outcome(parts):
        cost, path = join_repairs([p["repairs"] for p in parts])
        turns, illegal, distinct, last, role = [], 0, 0, None, None
        for part in parts:
            known = [r for r in part["turns"] if r is not None]
            turns += known[:1] + known[-1:]
            distinct += part["distinct"] - bool(known and known[0] == last)
            last = known[-1] if known else last
            illegal += part["illegal"] + (role is not None and role + part["roles"][0] not in ("su", "ua", "au"))
            role = part["roles"][1]
        report = {"gaps": turns[-1] - turns[0] + 1 - distinct if turns else 0,
                  **{c: sum(p[c] for p in parts) for c in ("blank", "duplicate", "truncated")},
                  "illegal": illegal, "cost": cost, "audit": "".join(audit for _, audit in path)}
        for part, (entry, audit) in zip(parts, path):
            yield {"conv_id": part["conv_id"], "stretch": part["stretch"], "entry": entry, "edits": audit,
                   **(report if part is parts[-1] else {})}

    def emit(rows):
        numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
        schema = pa.schema([("conv_id", kind), ("stretch", pa.int64()), ("entry", pa.int32()), ("edits", pa.string()),
                            *[(c, pa.int64()) for c in numbers], ("audit", pa.string())])
        return pa.RecordBatch.from_pylist(rows, schema=schema)

    out = []
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for part in batch.to_pylist():
            if whole and whole[0]["conv_id"] != part["conv_id"]:
                out.extend(outcome(whole))
                whole = []
                if len(out) >= 1000:
                    yield emit(out)
                    out = []
            repairs = {entry: {} for entry in range(4)}
            for r in part["repairs"]:
                repairs[r["entry"]][r["end"]] = r["cost"], r["audit"]
            whole.append({**part, "repairs": repairs})
    if whole:
        yield emit([*out, *outcome(whole)])


def _edited(batches):
    """The turns that remain or are new, in order."""
    for batch in batches:
        out = []
        for part in batch.to_pylist():
            rows, state = iter(part["rows"]), part["entry"]
            initials = iter(part["roles"])
            for place, edit in enumerate(part["edits"]):
                row, initial = (None, None) if edit == "I" else (next(rows), next(initials))
                if edit == "D":
                    continue
                # edits other than keeping a system turn lead to the user or the assistant
                role = initial if edit == "K" else "a" if state == 2 else "u"
                state = _FOLLOWING[state][role]
                out.append({"conv_id": part["conv_id"], "stretch": part["stretch"], "place": place, "edit": edit,
                            "new_role": None if edit == "K" else _ROLES[role], "content": row and row["content"]})
        schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), ("stretch", pa.int64()), ("place", pa.int32()),
                            ("edit", pa.string()), ("new_role", pa.string()), ("content", pa.binary())])
        yield pa.RecordBatch.from_pylist(out, schema=schema)


def repair_conversations(turns: DataFrame, stretch_rows: int = 256) -> Repaired:
    """Repair every conversation of ``turns`` (columns ``conv_id``, ``turn``, ``role``,
    ``text``; others are ignored).

    Rows are taken by turn, nulls first; rows of one turn by role and by how their text
    begins. A null role or text counts as an empty one. A row without a visible
    character is blank, one whose role and text came before in its conversation is a
    duplicate, and one whose last visible character is not ``.``, ``!`` or ``?`` is
    truncated; the first that applies counts. Blank rows and duplicates have to go.

    ``report`` has one row per conversation: ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles cannot follow one
    another), ``cost``, and ``audit``, the edits' initials: Keep, Rerole, Delete, Insert.
    ``turns`` holds the repaired conversations, ordered by ``stretch`` and ``place``.
    An empty table gives empty results; rows without a ``conv_id`` form one conversation.

    Only marks of a few bytes a row are sorted and repaired; texts are joined to the
    result at the end. A conversation of any length is dealt over tasks.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "content", F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))))
    visible = F.rtrim(F.col("text"), F.lit(_SPACE))
    marks = rows.select(
        "conv_id", "turn", "role", F.substring("text", 1, 32).alias("start"), "content",
        F.substring("role", 1, 1).alias("initial"), (visible == "").alias("blank"),
        (~F.right(visible, F.lit(1)).isin(".", "!", "?")).alias("short"))
    # where content of several turns came first; a struct, since that turn may be null
    first = (marks.groupBy(F.col("conv_id").alias("_conv"), F.col("content").alias("_content"))
             .agg(F.min(F.struct("turn")).alias("first_at"), F.max(F.struct("turn")).alias("_last"))
             .where("first_at != _last").drop("_last"))
    order = ["conv_id", "turn", "role", "start", "content"]
    kind = turns.schema["conv_id"].dataType.simpleString()
    stretches = stored(
        marks.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("content") == F.col("_content")), "left")
        .select(*order, "initial", "blank", "short", "first_at")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_cut(stretch_rows), f"""conv_id {kind}, stretch long, rows array<struct<turn: long, content: binary>>,
            roles array<string>, blank long, duplicate long, truncated long,
            repairs array<struct<entry: int, end: int, cost: long, audit: string>>"""), "stretches")

    known = F.filter("rows.turn", lambda t: t.isNotNull())
    pairs = F.zip_with(F.slice("roles", 1, F.size("roles") - 1), F.slice("roles", 2, F.size("roles")),
                       lambda a, b: F.concat(a, b))
    chain = stored(
        stretches.select(
            "conv_id", "stretch", "blank", "duplicate", "truncated", "repairs",
            F.array(F.get(known, F.lit(0)), F.element_at(known, F.when(F.size(known) > 0, -1))).alias("turns"),
            F.size(F.array_distinct(known)).alias("distinct"),
            F.array(F.get("roles", F.lit(0)), F.element_at("roles", -1)).alias("roles"),
            F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).alias("illegal"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "stretch")
        .mapInArrow(_joined, f"""conv_id {kind}, stretch long, entry int, edits string, gaps long, blank long, duplicate long,
            truncated long, illegal long, cost long, audit string"""), "repairs")
    report = chain.where("audit IS NOT NULL").drop("stretch", "entry", "edits")

    edited = chain.select("stretch", "entry", "edits").join(stretches.select("conv_id", "stretch", "rows", "roles"), "stretch")
    edited = edited.mapInArrow(_edited, f"""conv_id {kind}, stretch long, place int, edit string, new_role string,
        content binary""")
    texts = rows.select(F.col("content").alias("_content"), F.col("conv_id").alias("_conv"), "role", "text").dropDuplicates(
        ["_conv", "_content"])
    whole = edited.join(texts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("content") == F.col("_content")), "left")
    return Repaired(report, whole.select(
        "conv_id", "stretch", "place", "edit", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))


def _digested(batches):
    conv_id, digest, kind = None, None, None

    def emit():
        return pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, "sha256": digest.hexdigest()}],
            schema=pa.schema([("conv_id", kind), ("sha256", pa.string())]))

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for owner, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if digest is None or owner != conv_id:
                if digest is not None:
                    yield emit()
                conv_id, digest, gap = owner, hashlib.sha256(), b""
            digest.update(gap + f"{role}:{text}".encode())
            gap = b"\n"
    if digest is not None:
        yield emit()


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation, written as ``role:text`` lines. A digest
    takes all of a conversation in order, so its turns stream through one task, which
    holds one of them at a time. Conversations without turns have no row."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (turns.select("conv_id", "stretch", "place", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "stretch", "place").mapInArrow(_digested, f"conv_id {kind}, sha256 string"))
