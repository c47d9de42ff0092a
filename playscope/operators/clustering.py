"""Cluster centres, nearest-centre assignment and silhouettes.

Centres are few (one per cluster), so they are held on the driver like a
fitted model and applied to the points as column expressions; the points
themselves never leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# More centres than this means the labels are not cluster labels.
MAX_CENTRES = 10_000


def _dot(features: str, vec: Sequence[float]) -> Column:
    col = F.col(features)
    total = None
    for i, v in enumerate(vec):
        term = col[i] * F.lit(float(v))
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def squared_norm(features: str, dim: int) -> Column:
    col = F.col(features)
    total = F.lit(0.0)
    for i in range(dim):
        total = total + col[i] * col[i]
    return total


def squared_distance(features: str, centre: Sequence[float]) -> Column:
    col = F.col(features)
    total = None
    for i, v in enumerate(centre):
        diff = col[i] - F.lit(float(v))
        total = diff * diff if total is None else total + diff * diff
    return total if total is not None else F.lit(0.0)


def label_centres(points: DataFrame, label_col: str, features: str, dim: int) -> list[tuple[int, list[float], int]]:
    """(label, mean features, count) for every non-null label, sorted by label."""
    sums = [F.sum(F.col(features)[i]).alias(f"_s{i}") for i in range(dim)]
    rows = (points.where(F.col(label_col).isNotNull())
            .groupBy(label_col).agg(F.count(F.lit(1)).alias("_n"), *sums)
            .limit(MAX_CENTRES + 1).collect())
    if len(rows) > MAX_CENTRES:
        raise ValueError(f"more than {MAX_CENTRES} cluster labels")
    out = [(int(r[label_col]), [r[f"_s{i}"] / r["_n"] for i in range(dim)], int(r["_n"])) for r in rows]
    return sorted(out, key=lambda t: t[0])


def nearest_centre(features: str, centres: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """Struct (cluster_id, distance) of the nearest centre; ties go to the smaller id."""
    if not centres:
        return F.struct(F.lit(None).cast("int").alias("cluster_id"),
                        F.lit(None).cast("double").alias("distance"))
    candidates = F.array(*[
        F.struct(squared_distance(features, vec).alias("d2"), F.lit(int(cid)).alias("cid"))
        for cid, vec in centres])
    best = F.array_min(candidates)
    return F.struct(best["cid"].cast("int").alias("cluster_id"),
                    F.sqrt(best["d2"]).alias("distance"))


def cluster_moments(points: DataFrame, label_col: str, features: str, dim: int,
                    weight_col: str | None = None):
    """Per label: count, sum of features and sum of squared norms (driver-side,
    bounded). With ``weight_col`` a point counts that many times."""
    w = F.col(weight_col).cast("double") if weight_col else F.lit(1.0)
    sums = [F.sum(F.col(features)[i] * w).alias(f"_s{i}") for i in range(dim)]
    count = F.sum(w).cast("bigint") if weight_col else F.count(F.lit(1))
    rows = (points.groupBy(label_col)
            .agg(count.alias("_n"), F.sum(squared_norm(features, dim) * w).alias("_q"), *sums)
            .limit(MAX_CENTRES + 1).collect())
    if len(rows) > MAX_CENTRES:
        raise ValueError(f"more than {MAX_CENTRES} cluster labels")
    return sorted(((int(r[label_col]), int(r["_n"]), [r[f"_s{i}"] for i in range(dim)], r["_q"])
                   for r in rows), key=lambda t: t[0])


def _difference(total: Column, part: Column) -> Column:
    """``total - part``, or 0 where only rounding is left of it."""
    return F.when(total - part > F.lit(1e-12) * total, total - part).otherwise(F.lit(0.0))


def silhouettes(points: DataFrame, label_col: str, features: str, dim: int,
                weight_col: str | None = None) -> DataFrame:
    """Add ``silhouette`` per point, with squared Euclidean distances.

    d(x, C) is the mean squared distance from x to the points of C, x itself
    excluded; a = d(x, own), b = min over other clusters, s = (b - a) / max(a, b),
    0 for a point alone in its cluster or when a = b = 0. It uses per-cluster
    moments (n, sum y, sum |y|^2): the summed squared distance from x to C is
    n |x|^2 + sum |y|^2 - 2 x . sum y, so each point costs O(k * dim) and no
    pairs of points are formed. With fewer than two clusters s is null.
    With ``weight_col`` each row stands for that many identical points.
    """
    moments = cluster_moments(points, label_col, features, dim, weight_col)
    if len(moments) < 2:
        return points.withColumn("silhouette", F.lit(None).cast("double"))
    label = F.col(label_col)
    step = points.withColumn("_x2", squared_norm(features, dim))
    step = step.select("*", *[
        _difference(F.lit(float(n)) * F.col("_x2") + F.lit(float(q)), F.lit(2.0) * _dot(features, s1))
        .alias(f"_sum{i}") for i, (_, n, s1, q) in enumerate(moments)])
    own_sum, own_n, other = F.lit(None).cast("double"), F.lit(None).cast("bigint"), []
    for i, (cid, n, _, _) in enumerate(moments):
        is_own = label == F.lit(cid)
        own_sum = F.when(is_own, F.col(f"_sum{i}")).otherwise(own_sum)
        own_n = F.when(is_own, F.lit(n)).otherwise(own_n)
        other.append(F.when(~is_own, F.col(f"_sum{i}") / F.lit(float(n))))
    step = step.select("*", own_sum.alias("_own_sum"), own_n.alias("_own_n"),
                       F.least(*other).alias("_b"))
    step = step.withColumn("_a", F.when(F.col("_own_n") > 1,
                                        F.col("_own_sum") / (F.col("_own_n") - 1).cast("double")))
    a, b = F.col("_a"), F.col("_b")
    s = (F.when(F.col("_own_n") <= 1, F.lit(0.0))
         .when(F.greatest(a, b) == 0, F.lit(0.0))
         .otherwise((b - a) / F.greatest(a, b)))
    drop = ["_x2", "_own_sum", "_own_n", "_b", "_a"] + [f"_sum{i}" for i in range(len(moments))]
    return step.withColumn("silhouette", s).drop(*drop)
