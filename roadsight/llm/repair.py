"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then pairs of
a user turn and an assistant turn. Depth-first branch and bound finds the
cheapest edits: partial repairs wait on a stack, a lower bound on the rest of
the conversation tells which of them can still win, and a table per row and
state drops those that came there at a higher cost.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a truncated turn adds when it stays.
TRUNCATED_COST = 5
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "."
#: States: nothing kept yet, a system turn, a user turn, an assistant turn; and the roles that may follow each.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
GAPS = " \t\n\v\f\r"
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role: string, text: string>>")


def faults(turns: list[tuple[str, str]]) -> str:
    """The first fault of each (role, text), as one letter."""
    seen, found = set(), []
    for turn in turns:
        ink = turn[1].rstrip(GAPS)
        if not ink:
            found.append(BLANK)
        elif turn in seen:
            found.append(DUPLICATE)
        else:
            found.append(SOUND if ink.endswith((".", "!", "?")) else TRUNCATED)
        seen.add(turn)
    return "".join(found)


def _edits(role: str, fault: str, state: str) -> Iterator[tuple[str, int, str]]:
    """The edits of one row that are allowed in a state, as (edit, cost, next state), in the order of their letters."""
    yield DELETE, COSTS[DELETE], state
    if fault not in (BLANK, DUPLICATE):
        stays = TRUNCATED_COST if fault == TRUNCATED else 0
        if role in FOLLOWERS[state]:
            yield KEEP, COSTS[KEEP] + stays, role
        yield REROLE, COSTS[REROLE] + stays, FOLLOWERS[state][-1]


def suffix_bounds(rows: list[tuple[str, str]]) -> list[dict[str, int]]:
    """For each row and state, a lower bound on the cost of repairing the rows from there on.

    It lets a conversation end with any turn, which is never far from the true cost.
    """
    bounds = [dict.fromkeys(FOLLOWERS, 0)]
    for role, fault in reversed(rows):
        after = bounds[-1]
        here = {state: min(cost + after[then] for _, cost, then in _edits(role, fault, state)) for state in FOLLOWERS}
        for state in ("u", "a", "s", ""):
            here[state] = min(here[state], COSTS[INSERT] + here[FOLLOWERS[state][-1]])
        bounds.append(here)
    return bounds[::-1]


def _steps(rows: list[tuple[str, str]], at: int, state: str) -> list[tuple[str, int, int, str]]:
    """All edits from a place in a conversation, as (edit, cost, next row, next state), in the order of their letters."""
    steps = [(edit, cost, at + 1, then) for edit, cost, then in _edits(*rows[at], state)] if at < len(rows) else []
    return sorted([*steps, (INSERT, COSTS[INSERT], at, FOLLOWERS[state][-1])])


@functools.lru_cache(maxsize=10_000)
def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for rows with these first letters of roles and these faults.

    Of equally cheap ones the first in alphabetical order is returned. The
    search meets them in that order, so later ones of equal cost are dropped.
    """
    rows = list(zip(roles, faults, strict=True))
    bounds = suffix_bounds(rows)
    # a first repair, found by always taking the most promising edit, sets the cost to beat
    cost, at, state = 0, 0, ""
    while at < len(rows) or state not in COMPLETE:
        _, price, at, state = min(_steps(rows, at, state), key=lambda s: (s[1] + bounds[s[2]][s[3]], -s[2], s[0]))
        cost += price
    best, best_audit = min(cost, COSTS[DELETE] * len(rows)), None
    reached: dict[tuple[int, str], int] = {}
    stack: list[tuple[int, int, str, tuple | None]] = [(0, 0, "", None)]
    while stack:
        cost, at, state, edits = stack.pop()
        ahead = cost + bounds[at][state]
        if ahead > best or ahead == best and best_audit is not None or reached.get((at, state), cost + 1) <= cost:
            continue
        reached[at, state] = cost
        if at == len(rows) and state in COMPLETE:
            best, best_audit = cost, edits
            if edits is None:
                break
            continue
        stack.extend((cost + price, row, then, (edit, edits)) for edit, price, row, then in reversed(_steps(rows, at, state)))
    letters = []
    while best_audit:
        letters.append(best_audit[0])
        best_audit = best_audit[1]
    return best, "".join(reversed(letters))


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired conversation."""
    repaired, waiting, state = [], iter(turns), ""
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(waiting)
        if edit == DELETE:
            continue
        state = role[:1] if edit == KEEP else FOLLOWERS[state][-1]
        repaired.append((role if edit == KEEP else ROLES[state], text))
    return repaired


def repair_conversations(conversations: DataFrame, id_col: str = "conv_id", turns: str = "turns") -> DataFrame:
    """Faults, cheapest edits and repaired turns of every conversation (see ``gather_turns``).

    ``gaps`` counts turn numbers missing between the first and the last.
    ``blank``, ``duplicate`` and ``truncated`` count rows by their first fault:
    no visible character, role and text of an earlier row, no sentence mark at
    the end. ``illegal`` counts neighbours whose roles may not follow each
    other. ``audit`` has one letter per edit: K keeps a row, R gives it the
    other role, D deletes it and I inserts an empty turn. Null roles and texts
    count as empty. A conversation without rows needs no edits.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for conversation, rows in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                pairs = [(row["role"] or "", row["text"] or "") for row in rows or []]
                numbers = {row["turn"] for row in rows or []} - {None}
                roles = "".join(role[:1] or " " for role, _ in pairs)
                flaws = faults(pairs)
                cost, audit = cheapest_edits(roles, flaws)
                found.append({
                    "conv_id": conversation, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                    "blank": flaws.count(BLANK), "duplicate": flaws.count(DUPLICATE), "truncated": flaws.count(TRUNCATED),
                    "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), "cost": cost, "audit": audit,
                    "repaired": [{"role": role, "text": text} for role, text in apply_edits(pairs, audit)]})
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (
        field.split() for field in REPORT.split(", repaired")[0].split(", "))] + [("repaired", pa.list_(turn))])
    return conversations.selectExpr(f"CAST(`{id_col}` AS long)", f"`{turns}`").mapInArrow(repair, REPORT)
