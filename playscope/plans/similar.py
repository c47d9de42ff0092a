"""Reviews similar in content, so that readers can go from one to others like it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playscope.operators.neighbours import nearest_neighbours
from playscope.operators.ranking import top_n_per_group
from playscope.plans.clustering import review_points
from playscope.session import scratch_path
from playscope.sources import tables


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def most_similar(points: DataFrame, n: int = 5) -> DataFrame:
    """``review_id, rank, similar_review_id, similarity``: about the ``n`` nearest others of every point, by cosine.

    ``points`` has rows ``review_id, features``; those with only zeros have no
    direction and are left out. Many reviews say the same, so every direction is
    searched once, for all its reviews.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    unit = F.transform("features", lambda x: F.round(x / F.col("length"), 9))
    points = _stored(points.withColumn("length", length).where("length > 0")
                     .select("review_id", unit.alias("vector")), "directions")
    # One more than n reviews of a direction are enough to offer n others to each of its reviews.
    first = top_n_per_group(points, "vector", [F.col("review_id")], n + 1)
    directions = _stored(first.groupBy("vector").agg(F.min("review_id").alias("id"),
                                                     F.sort_array(F.collect_list("review_id")).alias("reviews")), "same-direction")

    def offers(cosine):
        return F.transform("reviews", lambda review: F.struct(cosine.alias("similarity"), review.alias("similar_review_id")))

    near = (nearest_neighbours(directions.select("id", "vector"), n)
            .join(directions.select(F.col("id").alias("other_id"), "reviews"), "other_id")
            .groupBy("id").agg(F.flatten(F.collect_list(offers(F.col("cosine")))).alias("others")))
    others = F.sort_array(F.coalesce("others", F.array().cast("array<struct<similarity:double,similar_review_id:bigint>>")), asc=False)
    lists = (directions.join(near, "id", "left")
             .select("vector", F.slice(F.concat(offers(F.lit(1.0)), others), 1, n + 1).alias("offers")))
    offered = F.filter("offers", lambda offer: offer["similar_review_id"] != F.col("review_id"))
    return (points.join(lists, "vector").select("review_id", F.posexplode(F.slice(offered, 1, n)).alias("at", "offer"))
            .select("review_id", (F.col("at") + 1).alias("rank"), "offer.similar_review_id", "offer.similarity"))


def similar_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    points = review_points(tables.game_reviews(spark, data_dir), tables.word_vectors(spark, data_dir))
    return most_similar(points.select("review_id", "features"))
