import hashlib
import re
from collections import Counter

import numpy as np

from playscope.llm.repair import cheapest_edits, repair_conversations, repair_digests, row_faults

SCHEMA = "conv_id long, turn long, role string, text string, cost string, repaired string"


def every_repair(turns, faults, row=0, roles="", cost=0, edits="", kept=(), inserted=0):
    """All edit sequences with a few insertions, as (cost, initials, result)."""
    if row == len(turns):
        if re.fullmatch("(s?(ua)+)?", roles):
            yield cost, edits, list(kept)
    else:
        role, text = turns[row]
        yield from every_repair(turns, faults, row + 1, roles, cost + 3, edits + "D", kept, inserted)
        if faults[row] not in ("blank", "duplicate"):
            extra = int(faults[row] == "truncated")
            yield from every_repair(turns, faults, row + 1, roles + (role[:1] or "-"), cost + extra, edits + "K",
                                    (*kept, (role, text)), inserted)
            for other in ("user", "assistant"):
                yield from every_repair(turns, faults, row + 1, roles + other[0], cost + extra + 2, edits + "R",
                                        (*kept, (other, text)), inserted)
    if inserted < 3:
        for other in ("user", "assistant"):
            yield from every_repair(turns, faults, row, roles + other[0], cost + 2, edits + "I", (*kept, (other, "")), inserted + 1)


def test_cheapest_edits_match_trying_all():
    rng = np.random.default_rng(5)
    roles = ["user", "assistant", "system", " ", "tool", ""]
    texts = ["Yes.", "No!", "It breaks o", " ", "Why? ", "Fine."]
    for n in range(60):
        size = int(rng.integers(0, 5))
        turns = [(roles[min(5, int(rng.exponential(1.2)))], texts[int(rng.integers(6))]) for _ in range(size)]
        faults = row_faults(turns)
        assert cheapest_edits(turns, faults) == min(every_repair(turns, faults), key=lambda r: r[:2]), turns


def plain_cost(turns, faults):
    """Least cost by going through the rows once."""
    free = {"": 0, "s": 99, "u": 99, "a": 99}
    def insert(cost):
        for _ in range(2):
            cost["u"] = min(cost["u"], min(cost[""], cost["s"], cost["a"]) + 2)
            cost["a"] = min(cost["a"], cost["u"] + 2)
        return cost
    cost = insert(free)
    for (role, _), fault in zip(turns, faults):
        after = {state: value + 3 for state, value in cost.items()}
        if fault not in ("blank", "duplicate"):
            for state in cost:
                fits = "a" if state == "u" else "u"
                after[fits] = min(after[fits], cost[state] + (fault == "truncated") + (0 if role[:1] == fits else 2))
            if role[:1] == "s":
                after["s"] = min(after["s"], cost[""] + (fault == "truncated"))
        cost = insert(after)
    return min(cost[""], cost["a"])


def test_long_conversations():
    rng = np.random.default_rng(6)
    for size in (50, 3000):
        turns = [(["user", "assistant", "system"][int(rng.integers(3))], f"Turn {k}{'.' if rng.random() < .7 else ''}")
                 for k in range(size)]
        faults = row_faults(turns)
        cost, audit, repaired = cheapest_edits(turns, faults)
        assert cost == plain_cost(turns, faults)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))
        counts = Counter(audit)
        kept_truncated = sum(fault == "truncated" for fault, edit in zip(faults, audit.replace("I", "")) if edit != "D")
        assert cost == 3 * counts["D"] + 2 * counts["I"] + 2 * counts["R"] + kept_truncated


def test_conversations_with_odd_rows(spark):
    # Made up: nulls, repeated and missing turns, an unknown role, and a conversation without rows.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 5, "user", "Bye"),
            (2, None, None, None), (2, None, "user", "So?"), (None, 3, "system", "Be kind."), (3, 2, "tool", "x.")]
    table = spark.createDataFrame([(*row, "c", "r") for row in rows], SCHEMA)
    named = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    got = {r.conv_id: r for r in repair_conversations(table, named).collect()}
    assert set(got) == {1, 2, 3, 9, None}
    def plain(r):
        return (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.repaired])
    assert plain(got[1]) == (3, 0, 1, 1, 1, 6, "KKDD", [("user", "Hi."), ("assistant", "Hello!")])
    assert plain(got[2]) == (0, 1, 0, 0, 1, 5, "DKI", [("user", "So?"), ("assistant", "")])
    assert plain(got[9]) == (0, 0, 0, 0, 0, 0, "", [])
    assert got[None].audit == "D" and got[3].audit == "D"
    digests = {r.conv_id: r.repaired_sha256 for r in repair_digests(repair_conversations(table, named)).collect()}
    assert digests[2] == hashlib.sha256(b"user:So?\nassistant:").hexdigest()
    assert digests[9] == hashlib.sha256(b"").hexdigest()
    assert repair_conversations(table.limit(0)).count() == 0
