"""Conversation repair by weighted interval parsing.

A sound conversation is empty, or an optional system turn and then user and assistant
turns in pairs.  Rows that break this are kept, given another role or deleted, and
missing turns are inserted, at the lowest total cost.

The repair grammar is in Chomsky normal form.  Its nonterminals are pairs of places in
a sound conversation: [p, r] derives every stretch of rows that leads from p to r, by
the rules [p, r] -> [p, q] [q, r] and, for a single row, by the edits allowed on it.
Inserted turns need no row, so their closure stands before and after each row.  A cell
holds the lowest (cost, audit) of its nonterminal, and cells of neighbouring spans are
combined bottom-up by span length.  Each rule holds wherever a span is cut, so halves
are enough and the work grows in step with the conversation.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
# Added for each row kept or given another role although its text stops short.
TRUNCATED_COST = 1

# Places in a sound conversation: its start, and after a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = PLACES = range(4)
# The place that a turn leads to, by where it stands and its role's initial.
MOVES = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ENDS = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_INK = re.compile(r"[^\x20\x09-\x0D]")
_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"

# Lowest (cost, audit) by place before and place after; pairs without a derivation are missing.
Cells = dict[tuple[int, int], tuple[int, str]]


def combine(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans as one span."""
    out: Cells = {}
    for (p, q), (cost, audit) in left.items():
        for r in PLACES:
            after = right.get((q, r))
            if after:
                whole = (cost + after[0], audit + after[1])
                if (p, r) not in out or whole < out[p, r]:
                    out[p, r] = whole
    return out


def _closure() -> Cells:
    """What inserted turns alone derive; no cheapest repair inserts more than two turns in a row."""
    one = {(p, p): (0, "") for p in PLACES}
    one |= {(p, r): (COSTS[INSERT], INSERT) for (p, role), r in MOVES.items() if role in ROLES}
    return combine(one, one)


INSERTED = _closure()


def row_cells(initial: str, fault: str | None) -> Cells:
    """Cells of a single row, with turns inserted around it."""
    row = {(p, p): (COSTS[DELETE], DELETE) for p in PLACES}
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for (p, role), r in MOVES.items():
            if role == initial:
                row[p, r] = (COSTS[KEEP] + extra, KEEP)
            elif role in ROLES:
                row[p, r] = (COSTS[REROLE] + extra, REROLE)
    return combine(combine(INSERTED, row), INSERTED)


def cheapest_repair(rows: list[tuple[str, str | None]]) -> tuple[int, str]:
    """The lowest cost and, among equal ones, the first audit for rows of (role initial, fault)."""
    known = {row: row_cells(*row) for row in set(rows)}
    spans = [known[row] for row in rows] or [INSERTED]
    while len(spans) > 1:
        spans = [combine(*spans[i:i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return min(spans[0][START, end] for end in ENDS if (START, end) in spans[0])


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text): blank, seen before, or not ended by a sentence mark."""
    found, seen = [], set()
    for turn in turns:
        text = turn[1]
        if not _INK.search(text):
            found.append(BLANK)
        elif turn in seen:
            found.append(DUPLICATE)
        else:
            found.append(None if text.rstrip(_SPACE)[-1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return found


def apply_audit(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired turns; the place alone decides the role of changed and inserted ones."""
    out, rows, place = [], iter(turns), START
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = ROLES["a" if place == USER else "u"]
        out.append((role, text))
        place = MOVES[place, role[:1]]
    return out


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find faults in every conversation and repair its structure at the lowest cost.

    ``turns`` has conv_id, turn, role and text, in any order.  Rows follow each other by
    turn, NULL first; rows of one turn by role and text.  Returns one row per conversation:
    conv_id, gaps (turn numbers missing between the first and the last), the rows whose
    first fault is blank, duplicate or truncated, illegal (neighbours whose roles may not
    follow one another), cost, audit (one letter per edit: Keep, Rerole, Delete, Insert)
    and turns, the repaired (role, text).  A NULL role or text counts as empty: such a role
    can't be kept, and an empty text is blank.  An empty table gives no rows.
    """
    row = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn"),
                   F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    held = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("rows"))
    numbers = F.array_compact(F.array_distinct("rows.turn"))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")

    @F.pandas_udf("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                  "turns array<struct<role:string,text:string>>")
    def repair(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        out = []
        for given in map(lambda *both: list(zip(*both)), roles, texts):
            found, initials = faults(given), [role[:1] for role, _ in given]
            cost, audit = cheapest_repair(list(zip(initials, found)))
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            out.append((*map(found.count, (BLANK, DUPLICATE, TRUNCATED)), illegal, cost, audit,
                        [{"role": role, "text": text} for role, text in apply_audit(given, audit)]))
        return pd.DataFrame(out, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"])

    return held.select("conv_id", gaps.alias("gaps"), repair(F.col("rows.role"), F.col("rows.text")).alias("r")).select(
        "conv_id", "gaps", "r.*")
