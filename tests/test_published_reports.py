"""The serving reports together, and profiles within clusters, against plain counts."""

from collections import Counter

import pytest

from playscope.plans.profiles import reviewer_profiles
from playscope.plans.publish import publish_reviews
from playscope.plans.reports import cluster_profile_mix, published_reports, serving_reports
from tests.test_brute_force import py_terms

# Made-up reviews with emoji, accents and marks: (review_id, text, app_id, score, cluster).
ROWS = [(1, "fun 😀 game", 10, 3.0, 0), (2, "fun😀😀 café", 10, 9.0, 0), (3, "👍🏽 fun", 10, 9.0, 0), (4, "️ bug", 20, 1.0, 1),
        (5, "bug 🐛 game", 20, 2.5, 1), (6, "bug", 10, 4.0, 1), (7, None, 10, 0.0, 1), (8, "😀", 10, 5.0, 2)]


def plain_reports(rows):
    clusters, out = {}, {}
    for row in rows:
        clusters.setdefault(row[4], []).append(row)
    largest = sorted(clusters, key=lambda c: (-len(clusters[c]), c))
    uses = Counter(term for row in rows for term in py_terms(row[1]))
    for cluster in largest[:10]:
        own = clusters[cluster]
        out["cluster_avg_score", str(cluster)] = sum(row[3] for row in own) / len(own)
        counts = Counter(term for row in own for term in py_terms(row[1]))
        scores = {}
        for term, n in counts.items():
            inside, everywhere = n / len(own), uses[term] / len(rows)
            if n >= 3 and inside > everywhere:
                scores[term] = (inside - everywhere) * inside / everywhere
        for term in sorted(scores, key=lambda t: (-scores[t], t))[:10]:
            out["cluster_significant_terms", f"{cluster}:{term}"] = scores[term]
        if cluster in largest[:2]:
            for term in sorted(counts, key=lambda t: (-counts[t], t))[:20]:
                out["cluster_top_terms", f"{cluster}:{term}"] = counts[term]
    games = Counter(row[2] for row in rows)
    game = [row for row in rows if row[2] == min(games, key=lambda g: (-games[g], g))]
    best = max(row[3] for row in game)
    out |= {("max_score_reviews", str(row[0])): row[3] for row in game if row[3] == best}
    return out | {("top_reviews", str(row[0])): row[3] for row in sorted(game, key=lambda row: (-row[3], row[0]))[:10]}


def test_reports_of_texts_with_emoji(spark):
    table = spark.createDataFrame([(i, text, app, score, 0.0, 0.0, 1, cluster) for i, text, app, score, cluster in ROWS],
                                  "review_id long, review_text string, app_id long, review_score double, "
                                  "app_avg_score double, app_max_score double, total_reviews long, cluster_id int")
    got = {(r.report, r.key): r.value for r in serving_reports(table).collect()}
    assert got == pytest.approx(plain_reports(ROWS))
    assert not any("😀" in key for _, key in got)


def test_published_reports_equal_plain_counts(spark, sf001):
    rows = [(r.review_id, r.review_text, r.app_id, r.review_score, r.cluster_id) for r in publish_reviews(spark, sf001).collect()]
    got = {(r.report, r.key): r.value for r in published_reports(spark, sf001).collect()}
    assert got == pytest.approx(plain_reports(rows))


def test_profiles_within_clusters(spark, sf001):
    profiles = {r.review_id: r.profile for r in reviewer_profiles(spark, sf001).collect()}
    want = Counter((r.cluster_id, profiles.get(r.review_id)) for r in publish_reviews(spark, sf001).collect())
    assert {(r.cluster_id, r.profile): r.n for r in cluster_profile_mix(spark, sf001).collect()} == want
