"""Text search against a plain ranking of every review."""

import json
import math
import tempfile
from collections import Counter

import pytest

from playscope.jobs import index_reviews, search_reviews
from playscope.plans.publish import publish_reviews
from playscope.plans.search import search
from playscope.plans.search import search_reviews as default_search
from tests.test_brute_force import TERM, regex


def all_terms(text):
    return regex.findall(TERM, (text or "").lower(), flags=regex.V1)


def plain_search(reviews, query):
    counts = {row.review_id: Counter(all_terms(row.review_text)) for row in reviews}
    lengths = {key: sum(c.values()) for key, c in counts.items() if c}
    mean = sum(lengths.values()) / len(lengths)
    scores = Counter()
    for word in set(all_terms(query)):
        n = sum(word in c for c in counts.values())
        for key, c in counts.items():
            if word in c:
                scores[key] += (math.log(1 + (len(lengths) - n + 0.5) / (n + 0.5))
                                * c[word] / (c[word] + 1.2 * (0.25 + 0.75 * lengths[key] / mean)))
    return sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:10]


@pytest.fixture(scope="module")
def published(spark, sf001):
    path = tempfile.mkdtemp(prefix="search-")
    publish_reviews(spark, sf001).write.parquet(f"{path}/table")
    assert index_reviews.main([f"{path}/table", f"{path}/index"]) == 0
    return path


@pytest.mark.parametrize("query", ["great story", "GAME the game", "Don't 10/10 é", "nowhereword", ""])
def test_search_ranks_like_a_plain_count(spark, published, query):
    reviews = spark.read.parquet(f"{published}/table")
    rows = reviews.collect()
    got = search(reviews, f"{published}/index", query).orderBy("rank").collect()
    want = plain_search(rows, query)
    assert [r.review_id for r in got] == [key for key, _ in want]
    assert [r.score for r in got] == pytest.approx([score for _, score in want])
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    texts = {r.review_id: (r.app_id, r.review_text) for r in rows}
    assert all(texts[r.review_id] == (r.app_id, r.review_text) for r in got)


def test_search_job_prints_the_best_reviews(spark, sf001, published, capsys):
    assert search_reviews.main([f"{published}/table", f"{published}/index", "great story"]) == 0
    printed = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    want = default_search(spark, sf001).orderBy("rank").collect()
    assert [row["review_id"] for row in printed] == [r.review_id for r in want] and len(want) == 10
