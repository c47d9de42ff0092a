"""Repair the turn structure of conversations at the least cost.

A sound conversation opens with an optional system turn, then users and
assistants alternate, and an assistant has the last word. Broken ones are
edited until they fit: rows are kept, given another role or deleted, and empty
turns are inserted. All ways to do so form a lattice of (rows done, role of the
last turn), whose cheapest path is found by an auction: nodes bid up their
prices while a path grows from its origin and shrinks again. The prices end as
exact distances, so every arc of every cheapest path shows as tight, and the
first of these paths in alphabetical order is the answer.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What edits cost; DELETE is the only choice for blank and repeated rows.
KEEP, INSERT, REROLE, DELETE = 0, 2, 2, 3
#: Added for a row that stays although its text breaks off.
TRUNCATED = 1

_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = frozenset(".!?")
_SOUND_PAIRS = frozenset(["su", "ua", "au"])
#: Role of the turn that may follow a user's, and any other.
_AFTER_USER, _AFTER_OTHERS = "assistant", "user"
#: Where a path may be: before any turn, or after one of a system, user or assistant.
_STATES = ("", "s", "u", "a")
_LAST_STATES = ("", "a")

Turn = tuple[str, str]


def row_faults(turns: list[Turn]) -> list[str | None]:
    """The first fault of every turn: ``blank``, ``duplicate`` of an earlier one, or ``truncated``."""
    seen, faults = set(), []
    for role, text in turns:
        words = text.strip(_SPACE)
        fault = ("blank" if not words else "duplicate" if (role, text) in seen
                 else "truncated" if words[-1] not in _SENTENCE_ENDS else None)
        seen.add((role, text))
        faults.append(fault)
    return faults


def _next_role(state: str) -> str:
    return _AFTER_USER if state == "u" else _AFTER_OTHERS


def _arcs(turns: list[Turn], faults: list[str | None], row: int, state: str) -> list[tuple[str, int, tuple[int, str]]]:
    """Edits possible at a node as ``(initial, cost, next node)``, in alphabetical order."""
    following = _next_role(state)[0]
    arcs = [("I", INSERT, (row, following))]
    if row < len(turns):
        arcs.insert(0, ("D", DELETE, (row + 1, state)))
        if faults[row] not in ("blank", "duplicate"):
            extra = TRUNCATED if faults[row] else 0
            initial = turns[row][0][:1]
            if initial == following or (initial == "s" and state == ""):
                arcs.append(("K", KEEP + extra, (row + 1, initial)))
            arcs.append(("R", REROLE + extra, (row + 1, following)))
    return arcs


def auction_prices(turns: list[Turn], faults: list[str | None]) -> tuple[dict, dict]:
    """The cost from every node to a sound end, and the arcs of every node.

    Prices start below the distances and never exceed an arc's cost plus the
    price behind it. The path's last node raises its price to that bound and
    leaves the path, or, where the price has reached the bound, the path grows by
    the cheapest arc. Origins are taken from the last row to the first, so a path
    is complete as soon as it meets an earlier origin, and the work grows with the
    number of rows.
    """
    price = {(len(turns), state): 0 for state in _LAST_STATES}
    done, arcs = set(price), {}
    for row in range(len(turns), -1, -1):
        nodes = [(row, state) for state in _STATES if (row, state) not in done]
        for node in nodes:
            price[node] = 0
        for node in [(row, state) for state in _STATES]:
            arcs[node] = _arcs(turns, faults, *node)
        for origin in nodes:
            path = [origin]
            while path[-1] not in done:
                node = path[-1]
                bound, best = min((cost + price[end], end) for _, cost, end in arcs[node])
                if price[node] < bound:
                    price[node] = bound
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(best)
            done.update(path)
    return price, arcs


def cheapest_edits(turns: list[Turn], faults: list[str | None]) -> tuple[int, str, list[Turn]]:
    """Cost, initials (Delete, Insert, Keep, Rerole) and result of the cheapest edits, of equal ones the first in ASCII order."""
    price, arcs = auction_prices(turns, faults)
    node, edits, repaired = (0, ""), [], []
    while node[0] < len(turns) or node[1] not in _LAST_STATES:
        edit, _, end = next(arc for arc in arcs[node] if price[node] == arc[1] + price[arc[2]])
        if edit == "K":
            repaired.append(turns[node[0]])
        elif edit != "D":
            repaired.append((_next_role(node[1]), turns[node[0]][1] if edit == "R" else ""))
        edits.append(edit)
        node = end
    return price[0, ""], "".join(edits), repaired


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_REPAIR = T.StructType([*[T.StructField(name, T.LongType()) for name in _COUNTS], T.StructField("audit", T.StringType()),
                        T.StructField("repaired", T.ArrayType(T.StructType().add("role", "string").add("text", "string")))])
_REPAIR_ARROW = pa.struct([*[(name, pa.int64()) for name in _COUNTS], ("audit", pa.string()),
                           ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


@F.arrow_udf(_REPAIR)
def _repair(conversations: pa.Array) -> pa.Array:
    out = []
    for rows in conversations.to_pylist():
        turns = [(row["role"], row["text"]) for row in rows or []]
        numbers = {row["turn"] for row in rows or []} - {None}
        faults = row_faults(turns)
        cost, audit, repaired = cheapest_edits(turns, faults)
        out.append({"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                    **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
                    "illegal": sum(a[0][:1] + b[0][:1] not in _SOUND_PAIRS for a, b in zip(turns, turns[1:])),
                    "cost": cost, "audit": audit, "repaired": [{"role": role, "text": text} for role, text in repaired]})
    return pa.array(out, _REPAIR_ARROW)


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``conv_id, turn, role, text``.

    Rows are taken by turn, null ones first, equal ones by role and text; null
    roles and texts are one space, and rows without a conversation form one.
    Returns ``conv_id``, the numbers of missing turn numbers (``gaps``), of
    ``blank``, ``duplicate`` and ``truncated`` rows and of neighbours whose roles
    don't fit (``illegal``), ``cost`` and initials (``audit``) of the edits, and
    the ``repaired`` turns. Ids of ``conversations`` without any row are returned
    as empty conversations. Other columns aren't read. One task holds a
    conversation at a time, whole.
    """
    blank = F.lit(" ")
    turn = F.struct("turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    turns = rows.select("conv_id", turn.alias("row"))
    if conversations is not None:
        nothing = F.lit(None).cast(turns.schema["row"].dataType)
        turns = turns.union(conversations.select("conv_id", nothing).distinct())
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
            .select("conv_id", _repair("rows").alias("repair")).select("conv_id", "repair.*"))


def repair_digests(repairs: DataFrame) -> DataFrame:
    """``repairs`` with the SHA-256 of the repaired turns (``role:text``, one a line) in place of the turns."""
    lines = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return repairs.select("conv_id", *_COUNTS, "audit", F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
