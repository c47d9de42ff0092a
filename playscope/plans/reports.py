"""Reports answered from the published table (see plans.publish).

Each report takes the published rows as a DataFrame; the ``(spark, data_dir)``
functions build them from the export and labels first. ``published_reports``
writes the table and answers all five serving questions from what it reads
back, as a serving system would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playscope.operators.joins import bounded_broadcast, join_group_table
from playscope.operators.ranking import bucket_sizes_ranked, top_n, top_n_per_group
from playscope.operators.terms import document_terms, significant_terms, top_terms
from playscope.plans.profiles import profile_records, with_profile_features
from playscope.plans.publish import PUBLISHED_COLUMNS, PUBLISHED_CTE, publish, write_published
from playscope.session import scratch_path
from playscope.sources import tables


def best_first():
    """Highest score first, ties to the smaller review_id."""
    return [F.col("review_score").desc(), F.col("review_id").asc()]


def _published(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(tables.game_reviews(spark, data_dir), tables.cluster_assignments(spark, data_dir))


def most_published_game(published: DataFrame):
    """The app_id with most published rows (ties to the smaller id), or None."""
    row = (published.groupBy("app_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("app_id").asc()).first())
    return None if row is None else row["app_id"]


def largest_clusters(published: DataFrame, n: int) -> DataFrame:
    """(cluster_id, rows, rank) of the n clusters with most rows, ties to the smaller id."""
    return bucket_sizes_ranked(published, "cluster_id", n, size_col="rows")


# --- cluster reports ------------------------------------------------------------

def cluster_avg_score_report(published: DataFrame, n: int = 10) -> DataFrame:
    sizes = published.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("doc_count"), F.avg("review_score").alias("avg_score"))
    ranked = top_n(sizes, [F.col("doc_count").desc(), F.col("cluster_id").asc()], n)
    return ranked.select("cluster_id", "doc_count", "avg_score", F.col("rank").cast("int"))


def cluster_top_terms_report(published: DataFrame, n_clusters: int = 2, size: int = 20) -> DataFrame:
    top = bounded_broadcast(largest_clusters(published, n_clusters).select("cluster_id"))
    rows = published.join(top, "cluster_id")
    ranked = top_terms(document_terms(rows, ["cluster_id"], "review_text"), "cluster_id", size)
    return ranked.select("cluster_id", "term", "doc_count", F.col("rank").cast("int"))


def cluster_significant_terms_report(published: DataFrame, n_clusters: int = 10,
                                     size: int = 10) -> DataFrame:
    top = largest_clusters(published, n_clusters).select("cluster_id", "rows")
    all_terms = document_terms(published, ["cluster_id"], "review_text")
    ranked = significant_terms(all_terms, "cluster_id", top, published.count(), size)
    return ranked.select("cluster_id", "term", "doc_count", "bg_count", "score",
                         F.col("rank").cast("int"))


def cluster_game_mix_report(published: DataFrame, n: int = 5) -> DataFrame:
    counts = published.groupBy("cluster_id", "app_id").agg(F.count(F.lit(1)).alias("n"))
    totals = published.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("_rows"))
    ranked = top_n_per_group(counts, "cluster_id", [F.col("n").desc(), F.col("app_id").asc()], n)
    return (join_group_table(ranked, totals, "cluster_id")
            .select("cluster_id", "app_id", "n", (F.col("n") / F.col("_rows")).alias("share"),
                    F.col("rank").cast("int")))


def cluster_profile_mix_report(published: DataFrame, profiles: DataFrame) -> DataFrame:
    """Published rows per (cluster, reviewer profile); no profile counts under null."""
    return (published.select("review_id", "cluster_id")
            .join(profiles.select("review_id", "profile"), "review_id", "left")
            .groupBy("cluster_id", "profile").agg(F.count(F.lit(1)).alias("n")))


# --- per-game reports -------------------------------------------------------------

def max_score_reviews_report(published: DataFrame, app_id=None) -> DataFrame:
    """The game's rows that reach its greatest (rounded) score, ties kept."""
    if app_id is None:
        app_id = most_published_game(published)
    game = published.where(F.col("app_id") == F.lit(app_id))
    best = game.agg(F.max("review_score").alias("_best"))
    return (game.join(bounded_broadcast(best), F.col("review_score") == F.col("_best"))
            .select(*PUBLISHED_COLUMNS))


def top_reviews_report(published: DataFrame, app_id=None, k: int = 10) -> DataFrame:
    if app_id is None:
        app_id = most_published_game(published)
    game = published.where(F.col("app_id") == F.lit(app_id))
    return top_n(game, best_first(), k).select(*PUBLISHED_COLUMNS, F.col("rank").cast("int"))


def score_lookup_report(published: DataFrame, app_id=None, score=None, size: int = 10) -> DataFrame:
    """Rows of one game with one exact score (rounded to 3 decimals), smallest ids first."""
    if app_id is None:
        app_id = most_published_game(published)
    game = published.where(F.col("app_id") == F.lit(app_id))
    if score is None:
        best = game.agg(F.max("review_score").alias("s")).first()
        score = None if best is None else best["s"]
    if score is None:
        return game.limit(0).select(*PUBLISHED_COLUMNS)
    hits = game.where(F.col("review_score") == F.round(F.lit(float(score)), 3))
    return hits.orderBy("review_id").limit(size).select(*PUBLISHED_COLUMNS)


def top_reviews_per_game_report(published: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_n_per_group(published, "app_id", best_first(), k)
    return ranked.select("app_id", F.col("rank").cast("int"), "review_id", "review_score", "cluster_id")


# --- all five serving questions ---------------------------------------------------

def serving_reports(published: DataFrame, app_id=None) -> DataFrame:
    """(report, key, value) rows of the five serving questions."""
    if app_id is None:
        app_id = most_published_game(published)
    avg = cluster_avg_score_report(published).select(
        F.lit("cluster_avg_score").alias("report"),
        F.col("cluster_id").cast("string").alias("key"), F.col("avg_score").alias("value"))
    sig = cluster_significant_terms_report(published).select(
        F.lit("cluster_significant_terms").alias("report"),
        F.concat(F.col("cluster_id").cast("string"), F.lit(":"), F.col("term")).alias("key"),
        F.col("score").alias("value"))
    top = cluster_top_terms_report(published).select(
        F.lit("cluster_top_terms").alias("report"),
        F.concat(F.col("cluster_id").cast("string"), F.lit(":"), F.col("term")).alias("key"),
        F.col("doc_count").cast("double").alias("value"))
    best = max_score_reviews_report(published, app_id).select(
        F.lit("max_score_reviews").alias("report"),
        F.col("review_id").cast("string").alias("key"), F.col("review_score").alias("value"))
    tops = top_reviews_report(published, app_id).select(
        F.lit("top_reviews").alias("report"),
        F.col("review_id").cast("string").alias("key"), F.col("review_score").alias("value"))
    return avg.unionByName(sig).unionByName(top).unionByName(best).unionByName(tops)


# --- queries over a data folder ---------------------------------------------------

def cluster_avg_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_avg_score_report(_published(spark, data_dir))


def cluster_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_top_terms_report(_published(spark, data_dir))


def approx_cluster_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequent-term report with estimate bounds; the term counts are exact
    (zero error), since (cluster, term) counts combine map-side like a shard's
    local counts and merge without loss."""
    return cluster_top_terms_report(_published(spark, data_dir))


def cluster_significant_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_significant_terms_report(_published(spark, data_dir))


def cluster_game_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_game_mix_report(_published(spark, data_dir))


def max_score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return max_score_reviews_report(_published(spark, data_dir))


def top_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_reviews_report(_published(spark, data_dir))


def score_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_lookup_report(_published(spark, data_dir))


def top_reviews_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_reviews_per_game_report(_published(spark, data_dir))


def cluster_profile_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = tables.game_reviews(spark, data_dir)
    profiles = with_profile_features(profile_records(reviews)).select("review_id", "profile")
    return cluster_profile_mix_report(_published(spark, data_dir), profiles)


def published_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to a table under the checkpoint folder, then report from that table."""
    path = scratch_path(spark, "published")
    write_published(_published(spark, data_dir), path)
    return serving_reports(spark.read.parquet(path))


# --- the same results in DuckDB SQL --------------------------------------------------

_DEFAULT_GAME = """,
game AS (SELECT app_id FROM P GROUP BY app_id ORDER BY count(*) DESC, app_id LIMIT 1),
rows_of_game AS (SELECT P.* FROM P JOIN game ON game.app_id = P.app_id)
"""

CLUSTER_AVG_SCORE_SQL = PUBLISHED_CTE + """
SELECT cluster_id, count(*) AS doc_count, avg(review_score) AS avg_score,
       CAST(row_number() OVER (ORDER BY count(*) DESC, cluster_id) AS INTEGER) AS rank
FROM P GROUP BY cluster_id ORDER BY doc_count DESC, cluster_id LIMIT 10
"""

MAX_SCORE_REVIEWS_SQL = PUBLISHED_CTE + _DEFAULT_GAME + """
SELECT * FROM rows_of_game
WHERE review_score = (SELECT max(review_score) FROM rows_of_game)
"""

TOP_REVIEWS_SQL = PUBLISHED_CTE + _DEFAULT_GAME + """
SELECT *, CAST(row_number() OVER (ORDER BY review_score DESC, review_id) AS INTEGER) AS rank
FROM rows_of_game ORDER BY review_score DESC, review_id LIMIT 10
"""

SCORE_LOOKUP_SQL = PUBLISHED_CTE + _DEFAULT_GAME + """
SELECT * FROM rows_of_game
WHERE review_score = (SELECT max(review_score) FROM rows_of_game)
ORDER BY review_id LIMIT 10
"""

TOP_REVIEWS_PER_GAME_SQL = PUBLISHED_CTE + """
SELECT app_id, CAST(rank AS INTEGER) AS rank, review_id, review_score, cluster_id FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY review_score DESC, review_id)
         AS rank FROM P)
WHERE rank <= 10
"""

CLUSTER_GAME_MIX_SQL = PUBLISHED_CTE + """
, counts AS (SELECT cluster_id, app_id, count(*) AS n FROM P GROUP BY cluster_id, app_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY n DESC, app_id) AS rank,
         sum(n) OVER (PARTITION BY cluster_id) AS rows_in_cluster
  FROM counts)
SELECT cluster_id, app_id, n, n / rows_in_cluster AS share, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 5
"""
