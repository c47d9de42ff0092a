import re
from collections import Counter
from itertools import permutations

import numpy as np

from playscope.llm.filters import audit_orders, failed_filters, gallop, union, union_sizes

# Made-up texts: short ones, repetitive ones, capitals, symbols, copies, a long one, nulls.
LONG = " ".join(f"w{k}" for k in range(250))
TEXTS = [(1, LONG), (2, LONG), (3, None), (4, ""), (5, "a " * 300), (6, LONG + " $"), (7, LONG.upper()), (8, "SHORT & LOUD"),
         (8, "SHORT & LOUD"), (None, LONG), (9, "é" * 50_000), (10, None), (11, "x y" * 200)]


def plain_failures(rows):
    """The filters as written in their description, one row at a time."""
    for doc_id, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        same = [other for other, known in rows if (known or "") == text and other is not None]
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": bool(same) and (doc_id is None or min(same) < doc_id)}
        yield doc_id, "".join(name for name in "ABCDE" if fails[name])


def test_failures_match_a_plain_check(docs, spark):
    table = docs(TEXTS).withColumnRenamed("source", "lang")
    got = Counter((r.doc_id, "".join(name for name in "ABCDE" if r[name])) for r in failed_filters(table).collect())
    assert got == Counter(plain_failures(TEXTS))


def test_unions_of_sorted_ids():
    rng = np.random.default_rng(1)
    for n in range(40):
        lists = [sorted(rng.choice(300, rng.integers(0, 60 if k else 299), replace=False).tolist()) for k in range(n % 6)]
        assert union(lists) == sorted(set().union(*lists))
    ids = list(range(0, 1000, 3))
    assert [gallop(ids, target, 5) for target in (0, 15, 16, 700, 5000)] == [5, 5, 6, 234, len(ids)]


def test_orders_match_applying_the_filters_one_by_one(spark):
    rng = np.random.default_rng(2)
    rows = [(["en", "de", None][int(rng.integers(3))], *[bool(x) for x in rng.random(4) < 0.4]) for _ in range(300)]
    table = spark.createDataFrame(rows, "part string, A boolean, B boolean, C boolean, good boolean")
    got = {(r.part, r.filter_order, r.step): r for r in
           audit_orders(union_sizes(table, "ABC", ["good"]), "ABC", ["good"]).collect()}
    removals, want = Counter(), {}
    for part in ("en", "de", ""):
        for order in permutations("ABC"):
            left = [row for row in rows if (row[0] or "") == part]
            everything = left
            for k, name in enumerate(order):
                at = "ABC".index(name) + 1
                removed = [row for row in left if row[at]]
                left = [row for row in left if not row[at]]
                removals[part, name] += len(removed)
                want[part, "".join(order), k + 1] = (
                    len(left), len(removed), sum(row[at] for row in everything) - len(removed),
                    sum(row[at] and sum(row[1:4]) == 1 for row in everything), sum(row[4] for row in removed), name)
    assert len(got) == len(want)
    for key, (kept, removed, redundant, unique, lost, name) in want.items():
        r = got[key]
        assert ((r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.shapley)
                == (kept, removed, redundant, unique, lost, removals[key[0], name])), key


def test_parts_without_failures_and_empty_tables(spark):
    schema = "part string, A boolean, B boolean"
    clean = spark.createDataFrame([("en", False, None)], schema)
    assert {(r.kept, r.removed, r.shapley) for r in audit_orders(union_sizes(clean, "AB"), "AB").collect()} == {(1, 0, 0)}
    assert audit_orders(union_sizes(clean.limit(0), "AB"), "AB").count() == 0
