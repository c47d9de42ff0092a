"""Mean embeddings, silhouettes, nearest centres and bisecting k-means on small points."""

import pytest
from pyspark.sql import functions as F

from playscope.operators.clustering import nearest_centre, silhouettes
from playscope.operators.embedding import mean_embeddings, vector_dimension
from playscope.plans.clustering import assign, centre_table, fit_clusters


def test_mean_embedding(spark):
    vectors = spark.createDataFrame([("good", [1.0, 0.0]), ("bad", [0.0, 1.0])],
                                    "word string, vector array<float>")
    rows = spark.createDataFrame([(1, ["good", "good", "bad", "zzz"]), (2, ["zzz"]), (3, [])],
                                 "id long, tokens array<string>")
    got = {r["id"]: r for r in mean_embeddings(rows, ["id"], "tokens", vectors, 2).collect()}
    assert got[1]["features"] == pytest.approx([2 / 3, 1 / 3])
    assert (got[1]["n_tokens"], got[1]["n_known"]) == (4, 3)
    assert got[2]["features"] == [0.0, 0.0] and got[3]["features"] == [0.0, 0.0]
    assert got[3]["n_tokens"] == 0


def test_vector_dimension_checks(spark):
    ok = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [0.0, 0.0])], "word string, vector array<float>")
    assert vector_dimension(ok) == 2
    bad = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [0.0])], "word string, vector array<float>")
    with pytest.raises(ValueError):
        vector_dimension(bad)
    null = spark.createDataFrame([("a", [1.0]), ("b", None)], "word string, vector array<float>")
    with pytest.raises(ValueError):
        vector_dimension(null)


@pytest.fixture(scope="module")
def four_points(spark):
    return spark.createDataFrame(
        [(1, [0.0, 0.0], 0), (2, [0.0, 1.0], 0), (3, [10.0, 0.0], 1), (4, [10.0, 1.0], 1)],
        "id long, features array<double>, label int").withColumn("copies", F.lit(1))


def test_silhouette_of_separated_pairs(four_points):
    s = [r["silhouette"] for r in silhouettes(four_points, "label", "features", 2).collect()]
    assert s == pytest.approx([99.5 / 100.5] * 4)


def test_silhouette_brute_force(spark):
    import random
    rnd = random.Random(7)
    pts = [(i, [rnd.uniform(-3, 3), rnd.uniform(-3, 3), rnd.uniform(-3, 3)], rnd.randrange(3))
           for i in range(40)] + [(99, [5.0, 5.0, 5.0], 7)]  # one point alone in its cluster
    df = spark.createDataFrame(pts, "id long, features array<double>, label int")
    got = {r["id"]: r["silhouette"] for r in silhouettes(df, "label", "features", 3).collect()}

    def d2(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))
    for i, x, lab in pts:
        own = [p for j, p, lb in pts if lb == lab and j != i]
        if not own:
            assert got[i] == 0.0
            continue
        a = sum(d2(x, p) for p in own) / len(own)
        b = min(sum(d2(x, p) for j, p, lb in pts if lb == other) /
                sum(1 for _, _, lb in pts if lb == other)
                for other in {lb for _, _, lb in pts} - {lab})
        assert got[i] == pytest.approx((b - a) / max(a, b), rel=1e-9, abs=1e-12)


def test_nearest_centre_ties_to_smaller_id(spark):
    df = spark.createDataFrame([([1.0, 0.0],)], "features array<double>")
    best = df.select(nearest_centre("features", [(5, [0.0, 0.0]), (2, [2.0, 0.0])]).alias("b")).first()["b"]
    assert (best["cluster_id"], best["distance"]) == (2, 1.0)


def test_bisecting_kmeans_splits_pairs(four_points):
    model = fit_clusters(four_points)
    got = {r["id"]: r["cluster_id"] for r in assign(model, four_points).collect()}
    assert got[1] == got[2] and got[3] == got[4] and got[1] != got[3]
    sizes = sorted(r["size"] for r in centre_table(model, four_points).collect())
    assert sizes == [2, 2]


def test_weighted_silhouette_equals_repeated_points(spark):
    from playscope.plans.clustering import silhouette_table
    base = [(1, [0.0, 0.0], 0, 2), (2, [0.0, 1.0], 0, 1), (3, [4.0, 0.0], 1, 1), (4, [5.0, 1.0], 1, 3)]
    weighted = spark.createDataFrame(base, "id long, features array<double>, label int, copies long")
    repeated = spark.createDataFrame(
        [(i * 10 + k, f, lab) for i, f, lab, c in base for k in range(c)],
        "id long, features array<double>, label int")
    a = {r["cluster_id"]: (r["n"], r["silhouette"])
         for r in silhouette_table(weighted, 2, weight_col="copies").collect()}
    b = {r["cluster_id"]: (r["n"], r["silhouette"]) for r in silhouette_table(repeated, 2).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0] and a[k][1] == pytest.approx(b[k][1])


def test_identical_points_in_two_clusters_have_no_silhouette(spark):
    for vector in ([0.1, 0.2, 0.3], [1.7, -2.9, 0.3], [1e3, 1e-3, 7.7]):
        points = spark.createDataFrame([(k, vector) for k in (0, 0, 0, 1, 1)], "label int, features array<double>")
        assert {r.silhouette for r in silhouettes(points, "label", "features", 3).collect()} == {0.0}
