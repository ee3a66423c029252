"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation is empty, or holds user and assistant turns by turns,
from a user turn to an assistant turn, after at most one system turn. Of all
edits that lead there, the cheapest are chosen by a Viterbi search. Its
survivors (one for each role that the repaired part may end with) form a tree of
edits. As soon as they share their past, it is passed on and forgotten, so a
task holds only the turns that are still undecided, not a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.common import content_key

# A role is known by its first letter. The state of a search is the role that the
# repaired part ends with, or nothing.
NOTHING, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
NAMES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWS = {(NOTHING, SYSTEM), (NOTHING, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

# Edits in the order by which equally cheap repairs are told apart.
DELETE, INSERT, KEEP, RENAME = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, RENAME: 1}
# What a turn that was cut off costs if it stays.
CUT_OFF = 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# (p, q): n says that whatever follows state q can follow state p for n more at most.
# A survivor that lags further behind another is on no cheapest way.
CATCH_UP = {
    (NOTHING, SYSTEM): 0, (NOTHING, USER): 5, (NOTHING, ASSISTANT): 0,
    (ASSISTANT, NOTHING): 2, (ASSISTANT, SYSTEM): 0, (ASSISTANT, USER): 5,
    (USER, NOTHING): 7, (USER, SYSTEM): 5, (USER, ASSISTANT): 5,
    (SYSTEM, USER): 5,
}

EDITS = "conv_id long, turn long, edit string, fault string, old_role string, role string, text string"


class Step:
    """A node of the tree: the edits at one turn, and the steps that follow it."""

    __slots__ = ("parent", "edits", "turn", "state", "next")

    def __init__(self, parent: Step | None, edits: str, turn: tuple | None, state: str):
        self.parent, self.edits, self.turn, self.state, self.next = parent, edits, turn, state, []
        if parent:
            parent.next.append(self)


def ways(state: str, turn: tuple) -> Iterator[tuple[int, str, str]]:
    """Cost, edits and next state of everything that can happen at a turn. Two
    turns inserted in a row never pay: deleting is cheaper."""
    _, role, _, fault = turn
    initial = role[:1]
    starts = [(0, "", state)] + [(COST[INSERT], INSERT, s) for s in NAMES if (state, s) in FOLLOWS]
    for cost, edits, at in starts:
        yield cost + COST[DELETE], edits + DELETE, at
        if fault not in (BLANK, DUPLICATE):
            cost += CUT_OFF * (fault == TRUNCATED)
            if (at, initial) in FOLLOWS:
                yield cost + COST[KEEP], edits + KEEP, initial
            for s in NAMES:
                if (at, s) in FOLLOWS:
                    yield cost + COST[RENAME], edits + RENAME, s


def forget(step: Step) -> None:
    """Drop a step that no survivor has passed, and all that led only to it."""
    while not step.next and step.parent:
        step.parent.next.remove(step)
        step = step.parent


def repaired(turns: Iterator[tuple]) -> Iterator[tuple]:
    """The edits of one conversation's ``turns`` (turn, role, text, fault), as soon
    as they are certain: (turn, edit, fault, old role, new role, text)."""
    base = Step(None, "", None, NOTHING)
    # State: cost, place in the order of the edits so far, last step. After a turn, no
    # survivor's edits are the beginning of another's, so the order of two never changes
    # with what follows, and their places stand for comparing them from the start.
    alive = {NOTHING: (0, 0, base)}

    def certain() -> Iterator[tuple]:
        nonlocal base
        ends = [step for _, _, step in alive.values()]
        while len(base.next) == 1 and base not in ends:
            past, base = base, base.next[0]
            base.parent = None
            yield from written(past.state, base)

    for turn in turns:
        best = {}
        for state, (cost, place, step) in alive.items():
            for more, edits, to in ways(state, turn):
                way = (cost + more, place, edits, state, step)
                if to not in best or way[:3] < best[to][:3]:
                    best[to] = way
        late = {q for (p, q), n in CATCH_UP.items() if p in best and q in best and best[q][0] > best[p][0] + n}
        order = sorted((way[1:3], to) for to, way in best.items() if to not in late)
        before = [step for _, _, step in alive.values()]
        alive = {to: (best[to][0], place, Step(best[to][4], best[to][2], turn, to)) for place, (_, to) in enumerate(order)}
        for step in before:
            forget(step)
        yield from certain()
    # The end: nothing left, an answer last, or an answer put after the last question.
    ends = [(*alive[s][:2], "", alive[s][2]) for s in (NOTHING, ASSISTANT) if s in alive]
    if USER in alive:
        ends.append((alive[USER][0] + COST[INSERT], alive[USER][1], INSERT, alive[USER][2]))
    cost, place, edits, last = min(ends, key=itemgetter(0, 1, 2))
    if edits:
        last = Step(last, edits, None, ASSISTANT)
    before = [step for _, _, step in alive.values()]
    alive = {last.state: (cost, place, last)}
    for step in before:
        if step is not last:
            forget(step)
    yield from certain()


def written(before: str, step: Step) -> Iterator[tuple]:
    """The rows of a step that follows state ``before``."""
    for edit in step.edits:
        if edit == INSERT:
            before = ASSISTANT if before == USER else USER
            yield None, edit, None, None, NAMES[before], ""
            continue
        turn, role, text, fault = step.turn
        new = {DELETE: None, KEEP: role, RENAME: NAMES.get(step.state)}[edit]
        yield turn, edit, fault, role, new, text


def with_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text with the first ``fault`` of each turn: ``blank``
    (white space only), ``duplicate`` (role and text occur earlier in the
    conversation), ``truncated`` (does not end with a full stop, exclamation or
    question mark), or null. Null roles and texts count as one space."""
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    h1, h2 = content_key(F.col("role"), F.col("text"))
    same = Window.partitionBy("conv_id", "_h1", "_h2").orderBy(F.col("turn").asc_nulls_first())
    end = F.right(F.rtrim(F.translate("text", "\t\n\x0b\f\r", "     ")), F.lit(1))
    fault = (
        F.when(end == "", BLANK)
        .when(F.col("_earlier") > 1, DUPLICATE)
        .when(~end.isin(".", "!", "?"), TRUNCATED)
    )
    numbered = filled.withColumns({"_h1": h1, "_h2": h2}).withColumn("_earlier", F.row_number().over(same))
    return numbered.select("conv_id", "turn", "role", "text", fault.alias("fault"))


def batches_of(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns), strict=True)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation of ``turns`` (conv_id, turn, role,
    text; other columns are ignored).

    One row per edit: conv_id, turn, edit (K keep, R change the role, D delete, I
    insert an empty turn), fault, old_role, role and text. Rows with a role, in
    their order, are the repaired conversation. A conversation's rows lie
    together and in order, which ``summarize_repairs`` relies on.

    Turns are taken by number, null first; ties by role, then text. Blank and
    repeated turns always go. Repeated rows count as repeated turns. Roles other
    than system, user and assistant are changed or deleted. Equally cheap repairs
    are settled by the smallest string of edits. Conversations with a null
    conv_id are one. An empty table gives no rows.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(EDITS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits = ((conv_id, *edit) for conv_id, rows in groupby(rows_of(batches), itemgetter(0)) for edit in repaired(r[1:] for r in rows))
        yield from batches_of(edits, schema)

    known = with_faults(turns).select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text", "fault")
    ordered = known.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return ordered.mapInArrow(run, EDITS)


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: what was wrong, what
    the repair cost, its edits, and a digest of the result by which a later run
    sees whether the conversation has changed.

    gaps (turn numbers missing between the first and the last), blank,
    duplicate, truncated (turns by fault), illegal (neighbours whose roles may not
    follow each other), cost, audit (the edits in order) and repaired_sha256 (of
    ``role:text`` joined by line breaks). Texts are read once and not held.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    columns = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def summary(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
        faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        first = last = previous = None
        distinct = illegal = cost = 0
        audit, digest, joint = [], hashlib.sha256(), ""
        for _, turn, edit, fault, old_role, role, text in rows:
            audit.append(edit)
            cost += COST[edit] + CUT_OFF * (fault == TRUNCATED and edit != DELETE)
            if edit != INSERT:
                if fault:
                    faults[fault] += 1
                pair = (previous, old_role[:1])
                illegal += previous is not None and (not previous or pair not in FOLLOWS)
                previous = old_role[:1]
                if turn is not None:
                    distinct += turn != last
                    first, last = turn if first is None else first, turn
            if role is not None:
                digest.update(f"{joint}{role}:{text}".encode())
                joint = "\n"
        gaps = 0 if first is None else last - first + 1 - distinct
        return conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches_of((summary(*g) for g in groupby(rows_of(batches), itemgetter(0))), schema)

    return edits.mapInArrow(run, columns)
