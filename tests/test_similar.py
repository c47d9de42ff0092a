"""Similar reviews against the cosines of all pairs."""

import numpy as np
import pytest

from playscope.operators import neighbours
from playscope.plans.clustering import review_points
from playscope.plans.similar import most_similar
from playscope.sources.tables import game_reviews, word_vectors


def check(points, rows, n=5):
    """Share of rows that are as similar as the true n-th neighbour; everything else must hold exactly."""
    points = [p for p in points if any(p[1])]
    if not points:
        assert rows == []
        return 1
    at = {p[0]: i for i, p in enumerate(points)}
    unit = np.array([p[1] for p in points]) / np.linalg.norm([p[1] for p in points], axis=1, keepdims=True)
    cosines = unit @ unit.T
    np.fill_diagonal(cosines, -2)
    expected = min(n, len(points) - 1)
    found = {}
    for r in sorted(rows, key=lambda r: r.rank):
        assert r.similarity == pytest.approx(cosines[at[r.review_id], at[r.similar_review_id]], abs=1e-6)
        found.setdefault(r.review_id, []).append(r)
    assert set(found) == (set(at) if expected else set())
    for own in found.values():
        assert [r.rank for r in own] == list(range(1, expected + 1)) and len({r.similar_review_id for r in own}) == expected
        assert all(a.similarity >= b.similarity - 1e-6 for a, b in zip(own, own[1:]))
    limit = np.sort(cosines, axis=1)[:, -expected] if expected else None
    return np.mean([r.similarity >= limit[at[r.review_id]] - 1e-6 for r in rows]) if rows else 1


@pytest.mark.parametrize("block", [1 << 14, 16])
def test_most_neighbours_are_the_true_ones(spark, sf001, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    points = review_points(game_reviews(spark, sf001), word_vectors(spark, sf001)).select("review_id", "features")
    assert check(points.collect(), most_similar(points).collect()) >= 0.9


@pytest.mark.parametrize("points", [
    [],
    [(1, [1.0, 0.0])],
    [(1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, [-1.0, 0.0])],
    [(i, [1.0, 0.0]) for i in range(20)] + [(30, [0.0, 2.0])],
    [(i, [float(i % 3 + 1), 1.0]) for i in range(9)],
    [(i, [1.0, float(i)]) for i in range(40)],
])
def test_few_points_and_equal_ones(spark, points):
    assert check(points, most_similar(spark.createDataFrame(points, "review_id long, features array<double>")).collect()) >= 0.9
