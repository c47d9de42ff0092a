"""Frequent and significant terms on a worked example, and terms against a Python tokenizer."""

import pytest

from playscope.plans.reports import cluster_significant_terms_report, cluster_top_terms_report
from playscope.plans.terms import review_terms
from playscope.sources import tables
from tests.test_brute_force import py_terms

TEXTS = [(0, "fun fun game"), (0, "fun game"), (0, "fun game"), (0, "game"),
         (1, "bug game"), (1, "bug game"), (1, "bug game"), (1, "bug fun game")]


@pytest.fixture(scope="module")
def published(spark):
    rows = [(i + 1, t, 100, 10.0, 10.0, 10.0, 8, c) for i, (c, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "review_id long, review_text string, app_id long, "
                                 "review_score double, app_avg_score double, app_max_score double, "
                                 "total_reviews long, cluster_id int")


def test_top_terms(published):
    got = {(r["cluster_id"], r["term"]): (r["doc_count"], r["rank"])
           for r in cluster_top_terms_report(published).collect()}
    assert got[(0, "game")] == (4, 1) and got[(0, "fun")] == (3, 2)
    assert got[(1, "bug")] == (4, 1) and got[(1, "game")] == (4, 2) and got[(1, "fun")] == (1, 3)


def test_significant_terms(published):
    got = [(r["cluster_id"], r["term"], r["doc_count"], r["bg_count"], r["score"], r["rank"])
           for r in cluster_significant_terms_report(published).orderBy("cluster_id").collect()]
    assert [g[:4] + (g[5],) for g in got] == [(0, "fun", 3, 4, 1), (1, "bug", 4, 4, 1)]
    assert [g[4] for g in got] == pytest.approx([0.375, 1.0])


def test_terms_match_python_analyzer(spark, sf001):
    reviews = tables.game_reviews(spark, sf001)
    got = {}
    for r in review_terms(reviews).collect():
        got.setdefault(r["source_row"], set()).add(r["term"])
    texts = {r["source_row"]: r["review"] for r in reviews.select("source_row", "review").collect()}
    mismatches = [s for s, t in texts.items() if got.get(s, set()) != py_terms(t)]
    assert not mismatches, [(s, texts[s], got.get(s), py_terms(texts[s])) for s in mismatches[:3]]
