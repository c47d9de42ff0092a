"""Analyzed terms of reviews and the per-game term reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playscope.operators.joins import bounded_broadcast
from playscope.operators.ranking import bucket_sizes_ranked
from playscope.operators.records import current_reviews
from playscope.operators.terms import document_terms as explode_terms
from playscope.operators.terms import significant_terms, top_terms
from playscope.sources import tables


def review_terms(reviews: DataFrame) -> DataFrame:
    """(source_row, review_id, term): distinct terms of every exported row.

    Exact copies (same source_row) are collapsed first, map-side.
    """
    rows = reviews.select("source_row", "review_id", "review").dropDuplicates(["source_row"])
    return explode_terms(rows, ["source_row", "review_id"], "review")


def document_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_terms(tables.game_reviews(spark, data_dir))


def english_current(reviews: DataFrame, language: str = "english") -> DataFrame:
    cur = current_reviews(reviews, columns=["app_id", "language", "review"])
    return cur.where(F.col("language") == language).select("review_id", "app_id", "review")


def game_top_terms_report(records: DataFrame, n_games: int = 10, size: int = 20) -> DataFrame:
    games = bounded_broadcast(bucket_sizes_ranked(records, "app_id", n_games).select("app_id"))
    terms = explode_terms(records.join(games, "app_id"), ["app_id"], "review")
    return top_terms(terms, "app_id", size).select("app_id", "term", "doc_count",
                                                   F.col("rank").cast("int"))


def game_significant_terms_report(records: DataFrame, n_games: int = 10,
                                  size: int = 10) -> DataFrame:
    games = bucket_sizes_ranked(records, "app_id", n_games, size_col="rows")
    all_terms = explode_terms(records, ["app_id"], "review")
    ranked = significant_terms(all_terms, "app_id", games.select("app_id", "rows"),
                               records.count(), size)
    return ranked.select("app_id", "term", "doc_count", "bg_count", "score",
                         F.col("rank").cast("int"))


def texts_of_top_games(reviews: DataFrame, n_games: int = 10, language: str = "english") -> DataFrame:
    """Current reviews of the ``n_games`` with most of them; the games are chosen before any text is moved."""
    current = current_reviews(reviews, columns=["app_id", "language"]).where(F.col("language") == language)
    games = bounded_broadcast(bucket_sizes_ranked(current, "app_id", n_games).select("app_id"))
    chosen = current.join(games, "app_id").select("review_id", "source_row", "app_id")
    texts = reviews.select("source_row", "app_id", "review").join(games, "app_id", "left_semi").drop("app_id")
    return chosen.join(texts, "source_row").dropDuplicates(["review_id"]).select("review_id", "app_id", "review")


def game_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_top_terms_report(texts_of_top_games(tables.game_reviews(spark, data_dir)))


def game_significant_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_significant_terms_report(english_current(tables.game_reviews(spark, data_dir)))
