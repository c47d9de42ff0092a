"""Reviewer profiles and review relevancy, normalized within each game title.

Groups are exact ``app_name`` strings (a trailing space makes another
group); profiles deliberately leave the game out so they compare across
games. All per-game bounds come from one aggregate that is joined back with
a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playscope.functions.scores import (min_max_scale, profile_key, ratio_bin, ratio_to_max,
                                        relevancy_score)
from playscope.operators.joins import join_group_table
from playscope.operators.ranking import top_n_per_group
from playscope.operators.records import current_reviews
from playscope.sources import tables

PROFILE_COLUMNS = ["app_name", "language", "recommended", "steam_purchase", "received_for_free",
                   "timestamp_updated", "weighted_vote_score", "comment_count",
                   "author.num_games_owned", "author.num_reviews", "author.playtime_at_review"]


def profile_records(reviews: DataFrame) -> DataFrame:
    """Current records with a title, flattened to the columns profiles use."""
    cur = current_reviews(reviews, columns=PROFILE_COLUMNS).where(F.col("app_name").isNotNull())
    return cur.select(
        "review_id", "app_name", "language", "recommended", "steam_purchase", "received_for_free",
        "timestamp_updated", "weighted_vote_score", "comment_count",
        F.col("author.num_games_owned").alias("num_games_owned"),
        F.col("author.num_reviews").alias("num_reviews"),
        F.col("author.playtime_at_review").alias("playtime_at_review"))


def game_bounds(records: DataFrame, key: str = "app_name") -> DataFrame:
    """Per game: maxima used for ratios and ranges used for min-max scaling."""
    return records.groupBy(key).agg(
        F.max("num_games_owned").alias("max_owned"),
        F.max("num_reviews").alias("max_reviews"),
        F.max("comment_count").alias("max_comments"),
        F.min("timestamp_updated").alias("min_time"),
        F.max("timestamp_updated").alias("max_time"),
        F.min("playtime_at_review").alias("min_playtime"),
        F.max("playtime_at_review").alias("max_playtime"))


def with_profile_features(records: DataFrame, key: str = "app_name") -> DataFrame:
    """Add ratios, min-max values, bins, author_class and profile to each record."""
    joined = join_group_table(records, game_bounds(records, key), key)
    owned_bin = ratio_bin(F.col("owned_ratio"))
    reviews_bin = ratio_bin(F.col("reviews_ratio"))
    return (joined
            .withColumn("owned_ratio", ratio_to_max("num_games_owned", "max_owned"))
            .withColumn("reviews_ratio", ratio_to_max("num_reviews", "max_reviews"))
            .withColumn("comment_ratio", ratio_to_max("comment_count", "max_comments"))
            .withColumn("time_norm", min_max_scale("timestamp_updated", "min_time", "max_time"))
            .withColumn("playtime_norm",
                        min_max_scale("playtime_at_review", "min_playtime", "max_playtime"))
            .withColumn("owned_bin", owned_bin)
            .withColumn("reviews_bin", reviews_bin)
            .withColumn("author_class", F.concat(F.col("owned_bin"), F.col("reviews_bin")))
            .withColumn("profile", profile_key("language", "recommended", "author_class",
                                               "steam_purchase", "received_for_free")))


def with_relevancy(features: DataFrame) -> DataFrame:
    """Add relevancy and profile_relevancy (mean relevancy of the profile, across games)."""
    rel = features.withColumn("relevancy", relevancy_score(
        "time_norm", "weighted_vote_score", "comment_ratio", "playtime_norm"))
    means = rel.groupBy("profile").agg(F.avg("relevancy").alias("profile_relevancy"))
    return join_group_table(rel, means, "profile")


def relevancy_records(reviews: DataFrame) -> DataFrame:
    """Relevancy of current titled records that have a playtime at review."""
    kept = profile_records(reviews).where(F.col("playtime_at_review").isNotNull())
    return with_relevancy(with_profile_features(kept)).select(
        "app_name", "review_id", "profile", "relevancy", "profile_relevancy")


def _features(spark, data_dir):
    return with_profile_features(profile_records(tables.game_reviews(spark, data_dir)))


# --- queries over a data folder ---------------------------------------------------

def game_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    records = profile_records(tables.game_reviews(spark, data_dir))
    return game_bounds(records).select("app_name", "max_owned", "max_reviews", "max_comments")


def game_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    records = profile_records(tables.game_reviews(spark, data_dir))
    return game_bounds(records).select("app_name", "min_time", "max_time", "min_playtime",
                                       "max_playtime")


def normalize_by_game_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).select("review_id", "app_name", "owned_ratio",
                                             "reviews_ratio", "comment_ratio")


def normalize_min_max_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).select("review_id", "app_name", "time_norm", "playtime_norm")


def author_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).select("review_id", "app_name", "owned_bin", "reviews_bin",
                                             "author_class")


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).select("review_id", "profile")


def author_class_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = _features(spark, data_dir)
    n_rec = F.sum(F.col("recommended").cast("bigint"))
    return feats.groupBy("author_class").agg(
        F.count(F.lit(1)).alias("n"), n_rec.alias("n_recommended"),
        (n_rec / F.count(F.lit(1))).alias("recommended_share"))


def review_relevancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return relevancy_records(tables.game_reviews(spark, data_dir))


def profile_avg_relevancy(spark: SparkSession, data_dir: str) -> DataFrame:
    rel = relevancy_records(tables.game_reviews(spark, data_dir))
    return rel.groupBy("profile").agg(F.count(F.lit(1)).alias("n"),
                                      F.avg("relevancy").alias("avg_relevancy"))


def relevancy_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    rel = relevancy_records(tables.game_reviews(spark, data_dir))
    return rel.groupBy("app_name").agg(F.count(F.lit(1)).alias("n"),
                                       F.avg("relevancy").alias("avg_relevancy"),
                                       F.max("relevancy").alias("max_relevancy"))


def most_relevant_reviews_per_game(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    rel = relevancy_records(tables.game_reviews(spark, data_dir))
    ranked = top_n_per_group(rel, "app_name",
                             [F.col("relevancy").desc(), F.col("review_id").asc()], n)
    return ranked.select("app_name", F.col("rank").cast("int"), "review_id", "profile", "relevancy")



# --- the same results in DuckDB SQL --------------------------------------------------

PROFILE_FEATURES_CTE = """
WITH cur AS (
  SELECT * FROM game_reviews WHERE review_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY review_id
                             ORDER BY timestamp_updated DESC, source_row DESC) = 1),
rec AS (
  SELECT review_id, app_name, language, recommended, steam_purchase, received_for_free,
         timestamp_updated, weighted_vote_score, comment_count,
         author.num_games_owned AS owned, author.num_reviews AS nrev,
         author.playtime_at_review AS pt
  FROM cur WHERE app_name IS NOT NULL {extra_filter}),
b AS (
  SELECT app_name, max(owned) AS max_owned, max(nrev) AS max_reviews,
         max(comment_count) AS max_comments, min(timestamp_updated) AS min_time,
         max(timestamp_updated) AS max_time, min(pt) AS min_playtime, max(pt) AS max_playtime
  FROM rec GROUP BY app_name),
f0 AS (
  SELECT r.*, b.* EXCLUDE (app_name),
    CASE WHEN max_owned = 0 THEN 0.0 ELSE owned / max_owned END AS owned_ratio,
    CASE WHEN max_reviews = 0 THEN 0.0 ELSE nrev / max_reviews END AS reviews_ratio,
    CASE WHEN max_comments = 0 THEN 0.0 ELSE comment_count / max_comments END AS comment_ratio,
    CASE WHEN max_time = min_time THEN 0.0
         ELSE (timestamp_updated - min_time) / (max_time - min_time) END AS time_norm,
    CASE WHEN pt IS NULL THEN NULL WHEN max_playtime = min_playtime THEN 0.0
         ELSE (pt - min_playtime) / (max_playtime - min_playtime) END AS playtime_norm
  FROM rec r JOIN b USING (app_name)),
f1 AS (
  SELECT *,
    CASE WHEN owned_ratio <= 0.25 THEN '1' WHEN owned_ratio <= 0.5 THEN '2'
         WHEN owned_ratio <= 0.75 THEN '3' ELSE '4' END AS owned_bin,
    CASE WHEN reviews_ratio <= 0.25 THEN '1' WHEN reviews_ratio <= 0.5 THEN '2'
         WHEN reviews_ratio <= 0.75 THEN '3' ELSE '4' END AS reviews_bin
  FROM f0),
f AS (
  SELECT *, owned_bin || reviews_bin AS author_class,
    language || '|' || CASE WHEN recommended THEN 'Positive' ELSE 'Negative' END || '|'
      || owned_bin || reviews_bin || '|'
      || CASE WHEN steam_purchase THEN 'Steam' ELSE 'Not Steam' END || '|'
      || CASE WHEN received_for_free THEN 'Free' ELSE 'Purchased' END AS profile
  FROM f1)
"""

_ALL_PROFILE_RECORDS = PROFILE_FEATURES_CTE.format(extra_filter="")
_RELEVANCY_CTE = PROFILE_FEATURES_CTE.format(extra_filter="AND author.playtime_at_review IS NOT NULL") + """,
rel AS (
  SELECT app_name, review_id, profile,
         0.1 * time_norm + 0.3 * weighted_vote_score + 0.3 * comment_ratio
           + 0.3 * playtime_norm AS relevancy
  FROM f),
relp AS (
  SELECT *, avg(relevancy) OVER (PARTITION BY profile) AS profile_relevancy FROM rel)
"""

GAME_MAXIMA_SQL = _ALL_PROFILE_RECORDS + """
SELECT app_name, max_owned, max_reviews, max_comments FROM b
"""

GAME_RANGES_SQL = _ALL_PROFILE_RECORDS + """
SELECT app_name, min_time, max_time, min_playtime, max_playtime FROM b
"""

NORMALIZE_BY_GAME_MAX_SQL = _ALL_PROFILE_RECORDS + """
SELECT review_id, app_name, owned_ratio, reviews_ratio, comment_ratio FROM f
"""

NORMALIZE_MIN_MAX_BY_GAME_SQL = _ALL_PROFILE_RECORDS + """
SELECT review_id, app_name, time_norm, playtime_norm FROM f
"""

AUTHOR_CLASS_SQL = _ALL_PROFILE_RECORDS + """
SELECT review_id, app_name, owned_bin, reviews_bin, author_class FROM f
"""

REVIEWER_PROFILES_SQL = _ALL_PROFILE_RECORDS + """
SELECT review_id, profile FROM f
"""

AUTHOR_CLASS_RECOMMENDATION_SQL = _ALL_PROFILE_RECORDS + """
SELECT author_class, count(*) AS n, sum(CAST(recommended AS BIGINT)) AS n_recommended,
       sum(CAST(recommended AS BIGINT)) / count(*) AS recommended_share
FROM f GROUP BY author_class
"""

REVIEW_RELEVANCY_SQL = _RELEVANCY_CTE + """
SELECT app_name, review_id, profile, relevancy, profile_relevancy FROM relp
"""

PROFILE_AVG_RELEVANCY_SQL = _RELEVANCY_CTE + """
SELECT profile, count(*) AS n, avg(relevancy) AS avg_relevancy FROM relp GROUP BY profile
"""

RELEVANCY_BY_GAME_SQL = _RELEVANCY_CTE + """
SELECT app_name, count(*) AS n, avg(relevancy) AS avg_relevancy,
       max(relevancy) AS max_relevancy
FROM relp GROUP BY app_name
"""

MOST_RELEVANT_REVIEWS_PER_GAME_SQL = _RELEVANCY_CTE + """
SELECT app_name, CAST(rank AS INTEGER) AS rank, review_id, profile, relevancy FROM (
  SELECT *, row_number() OVER (PARTITION BY app_name ORDER BY relevancy DESC, review_id) AS rank
  FROM relp)
WHERE rank <= 5
"""
