"""Review scores and per-game score statistics over the typed export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playscope.functions.scores import exact_mean, review_score
from playscope.operators.joins import join_group_table
from playscope.operators.records import current_reviews
from playscope.sources import tables

SCORE_COLUMNS = ["app_id", "recommended", "votes_helpful", "author.playtime_forever"]


def with_score(df: DataFrame) -> DataFrame:
    """Add review_score (unrounded) from recommended, playtime_forever and votes."""
    return df.withColumn("review_score", review_score(
        "recommended", F.col("author.playtime_forever"), "votes_helpful"))


def scored_current(reviews: DataFrame) -> DataFrame:
    """Current records that can be scored (playtime known), all languages,
    as (review_id, app_id, review_score)."""
    cur = current_reviews(reviews, columns=SCORE_COLUMNS)
    cur = cur.where(F.col("author.playtime_forever").isNotNull())
    return with_score(cur).select("review_id", "app_id", "review_score")


def score_stats(scored: DataFrame, key: str = "app_id") -> DataFrame:
    """Per key: n, score_sum, avg_score and max_score, zeros included."""
    return scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("review_score").alias("score_sum"),
        F.avg("review_score").alias("avg_score"),
        F.max("review_score").alias("max_score"))


def game_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_stats(scored_current(tables.game_reviews(spark, data_dir)))


def attach_stats(scored: DataFrame, key: str = "app_id") -> DataFrame:
    """Each scored row with its group's mean (decimal, exact), max and count of scores.

    The per-group table is aggregated map-side and joined back by a
    join that adaptive execution plans, so a hot game's rows are never sorted in one task.
    """
    stats = scored.groupBy(key).agg(
        exact_mean("review_score").alias("app_avg_score"),
        F.max("review_score").alias("app_max_score"),
        F.count(F.lit(1)).alias("total_reviews"))
    return join_group_table(scored, stats, key)


def attach_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scored_current(tables.game_reviews(spark, data_dir))
    return attach_stats(scored).select(
        "review_id", "app_id", "review_score", F.col("app_avg_score").cast("double"),
        "app_max_score", "total_reviews")


def approx_game_score_quantiles(spark: SparkSession, data_dir: str,
                                accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile score per game.

    percentile_approx keeps a mergeable quantile sketch per game (rank error
    at most n / accuracy) and returns actual scores of the game.
    """
    scored = scored_current(tables.game_reviews(spark, data_dir))
    q = F.percentile_approx("review_score", [0.5, 0.9, 0.99], accuracy)
    return (scored.groupBy("app_id").agg(q.alias("_q"))
            .select("app_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


# --- the same results in DuckDB SQL --------------------------------------------------

SCORED_CURRENT_CTE = """
WITH cur AS (
  SELECT * FROM game_reviews WHERE review_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY review_id
                             ORDER BY timestamp_updated DESC, source_row DESC) = 1),
scored AS (
  SELECT review_id, app_id,
         CASE WHEN recommended THEN 10 + 0.02::DOUBLE * author.playtime_forever + votes_helpful
              ELSE 0.0 END AS review_score
  FROM cur WHERE author.playtime_forever IS NOT NULL)
"""

GAME_SCORE_STATS_SQL = SCORED_CURRENT_CTE + """
SELECT app_id, count(*) AS n, sum(review_score) AS score_sum, avg(review_score) AS avg_score,
       max(review_score) AS max_score
FROM scored GROUP BY app_id
"""

ATTACH_GAME_STATS_SQL = SCORED_CURRENT_CTE + """
SELECT review_id, app_id, review_score,
       avg(review_score) OVER (PARTITION BY app_id) AS app_avg_score,
       max(review_score) OVER (PARTITION BY app_id) AS app_max_score,
       count(*) OVER (PARTITION BY app_id) AS total_reviews
FROM scored
"""
