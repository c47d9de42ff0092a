"""The published serving table: scored English reviews with their cluster label.

One row per review_id: review_id, review_text, app_id, review_score,
app_avg_score, app_max_score, total_reviews, cluster_id. Game statistics
come from every scored English review (labelled or not, recommended or not)
and are never recomputed after the label join; the three scores are rounded
to three decimals; at most ``limit`` rows, those with the smallest ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playscope.functions.scores import round_half_away
from playscope.functions.text import blank_tabs
from playscope.operators.ranking import smallest_key_cutoff, top_n_per_group
from playscope.operators.records import latest_records, review_labels
from playscope.plans.scoring import attach_stats, with_score
from playscope.sources import tables
from playscope.sources.delimited import records_by_position, scan_text
from playscope.sources.exports import scan_assignments, scan_reviews
from playscope.sources.sinks import written

PUBLISH_LIMIT = 1_000_000
PUBLISHED_COLUMNS = ["review_id", "review_text", "app_id", "review_score", "app_avg_score",
                     "app_max_score", "total_reviews", "cluster_id"]
#: Fields of the lines that the scoring job writes.
SCORED_POSITIONS = {"review_id": (0, T.LongType()), "review_text": (1, T.StringType()), "app_id": (2, T.LongType()),
                    "review_score": (3, T.DoubleType()), "app_avg_score": (4, T.DoubleType()),
                    "app_max_score": (5, T.DoubleType()), "total_reviews": (6, T.LongType())}


def scored_set(reviews: DataFrame, language: str = "english") -> DataFrame:
    """Latest scorable record of each review in ``language``, with its score."""
    eligible = reviews.where((F.col("language") == language)
                             & F.col("review_id").isNotNull()
                             & F.col("author.playtime_forever").isNotNull())
    latest = latest_records(eligible, columns=["app_id", "review", "recommended",
                                               "votes_helpful", "author.playtime_forever"])
    return with_score(latest).select("review_id", "app_id", "review", "review_score")


def publish(reviews: DataFrame, assignments: DataFrame, limit: int | None = PUBLISH_LIMIT,
            language: str = "english") -> DataFrame:
    """Build the published rows (not yet written)."""
    scored = attach_stats(scored_set(reviews, language)).withColumnRenamed("review", "review_text")
    return publish_scored(scored, assignments, limit)


def publish_scored(scored: DataFrame, assignments: DataFrame, limit: int | None = PUBLISH_LIMIT) -> DataFrame:
    """The published rows of scored reviews (one per review_id) that have a label."""
    labelled = scored.join(review_labels(assignments), "review_id")
    if limit is not None:
        cutoff = smallest_key_cutoff(labelled, "review_id", limit)
        if cutoff is not None:
            labelled = labelled.where(F.col("review_id") <= F.lit(cutoff))
    return labelled.select(
        "review_id",
        blank_tabs("review_text").alias("review_text"),
        "app_id",
        round_half_away("review_score").alias("review_score"),
        round_half_away("app_avg_score").alias("app_avg_score"),
        round_half_away("app_max_score").alias("app_max_score"),
        F.col("total_reviews").cast("bigint").alias("total_reviews"),
        F.col("cluster_id").cast("int").alias("cluster_id"))


def publish_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(tables.game_reviews(spark, data_dir), tables.cluster_assignments(spark, data_dir))


def write_published(published: DataFrame, path: str) -> int:
    """Replace the serving table at ``path``, one row per review_id; return its number of rows.

    Rows are range-partitioned on (app_id, review_id) and sorted, so Parquet
    statistics let a per-game lookup skip row groups, and a game with many
    reviews spreads over several files. Overwriting makes a rerun after a
    stop produce the same table with no duplicates.
    """
    rows = published.repartitionByRange("app_id", "review_id").sortWithinPartitions("app_id", "review_id")
    return written(rows, lambda rows: rows.write.mode("overwrite").parquet(path))


def run_publish(spark: SparkSession, reviews_path: str, assignments_path: str, out_path: str,
                limit: int | None = PUBLISH_LIMIT) -> dict[str, int]:
    """Publish a review export with the labels of a clustering; report scored, labelled and published counts."""
    reviews = scan_reviews(spark, reviews_path)
    assignments = scan_assignments(spark, assignments_path)
    scored = scored_set(reviews)
    labelled = scored.join(review_labels(assignments), "review_id")
    published = write_published(publish(reviews, assignments, limit), out_path)
    return {"scored": scored.count(), "labelled": labelled.count(), "published": published}


def run_publish_scored(spark: SparkSession, scored_path: str, assignments_path: str, out_path: str,
                       limit: int | None = PUBLISH_LIMIT) -> dict[str, int]:
    """Publish the lines that the scoring job wrote, without scoring again; report the published count.

    Of several lines of one review the one with the highest score is published.
    """
    lines = records_by_position(scan_text(spark, scored_path), SCORED_POSITIONS)
    order = [F.col("review_score").desc(), F.col("app_id"), F.col("review_text")]
    scored = top_n_per_group(lines, "review_id", order, 1).drop("rank")
    return {"published": write_published(publish_scored(scored, scan_assignments(spark, assignments_path), limit), out_path)}


# --- the same results in DuckDB SQL --------------------------------------------------

PUBLISHED_CTE = """
WITH latest AS (
  SELECT * FROM game_reviews
  WHERE language = 'english' AND review_id IS NOT NULL
    AND author.playtime_forever IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY review_id
                             ORDER BY timestamp_updated DESC, source_row DESC) = 1),
scored AS (
  SELECT review_id, app_id, review,
         CASE WHEN recommended THEN 10 + 0.02::DOUBLE * author.playtime_forever + votes_helpful
              ELSE 0.0 END AS review_score
  FROM latest),
stats AS (
  SELECT *, avg(CAST(review_score AS DECIMAL(38,9))) OVER (PARTITION BY app_id) AS app_avg,
         max(review_score) OVER (PARTITION BY app_id) AS app_max,
         count(*) OVER (PARTITION BY app_id) AS total_reviews
  FROM scored),
labels AS (
  SELECT review_id, min(cluster_id) AS cluster_id FROM cluster_assignments
  WHERE review_id IS NOT NULL AND cluster_id IS NOT NULL GROUP BY review_id),
P AS (
  SELECT s.review_id, replace(s.review, chr(9), ' ') AS review_text, s.app_id,
         CAST(round(CAST(s.review_score AS DECIMAL(38,9)), 3) AS DOUBLE) AS review_score,
         CAST(round(s.app_avg, 3) AS DOUBLE) AS app_avg_score,
         CAST(round(CAST(s.app_max AS DECIMAL(38,9)), 3) AS DOUBLE) AS app_max_score,
         s.total_reviews, l.cluster_id
  FROM stats s JOIN labels l ON l.review_id = s.review_id
  ORDER BY s.review_id LIMIT 1000000)
"""

PUBLISH_REVIEWS_SQL = PUBLISHED_CTE + "SELECT * FROM P"
