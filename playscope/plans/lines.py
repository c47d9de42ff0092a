"""Jobs over prepared tab-separated export lines: typing, accounting,
scoring and reviewer relevancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playscope.functions.scores import exact_mean, format_decimal, review_score, round_half_away, shortest_decimal
from playscope.functions.text import blank_tabs
from playscope.operators.joins import join_group_table
from playscope.plans.profiles import with_profile_features, with_relevancy
from playscope.sources import tables
from playscope.sources.delimited import classify_lines, line_reasons, records_by_header
from playscope.sources.sinks import text_line

SCORED_COLUMNS = ["review_id", "review_text", "app_id", "review_score", "app_avg_score",
                  "app_max_score", "total_reviews"]
RELEVANCY_COLUMNS = ["app_name", "review_id", "profile", "relevancy", "profile_relevancy"]
SCORE_INPUTS = ["review_id", "app_id", "votes_helpful", "author_playtime_forever"]
PROFILE_INPUTS = ["review_id", "app_name", "author_num_games_owned", "author_num_reviews",
                  "timestamp_updated", "weighted_vote_score", "comment_count",
                  "author_playtime_at_review"]


# --- typing and accounting ------------------------------------------------------

def parse_lines(lines: DataFrame) -> DataFrame:
    return records_by_header(lines)


def dropped_line_counts(lines: DataFrame) -> dict[str, int]:
    """Lines dropped by the parser, per reason (header, empty, field_count)."""
    rows = (classify_lines(lines).where(F.col("kind") != "data")
            .groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect())
    counts = {"header": 0, "empty": 0, "field_count": 0}
    counts.update({r["kind"]: r["n"] for r in rows})
    return counts


def malformed_report(lines: DataFrame) -> DataFrame:
    return (line_reasons(lines).groupBy("file_name", "reason")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line_no")))


def drop_marker(lines: DataFrame, marker: str = "app_id") -> DataFrame:
    """Lines that do not contain ``marker`` (case-sensitive substring)."""
    return lines.where(~F.col("line").contains(marker)).select("file_name", "line_no", "line")


# --- scoring -----------------------------------------------------------------------

def missing_any(cols) -> F.Column:
    cond = None
    for c in cols:
        part = F.col(c).isNull()
        cond = part if cond is None else cond | part
    return cond


def score_records(records: DataFrame) -> DataFrame:
    """Score typed records (unrounded) and attach per-game mean, max and count.

    Records missing a score input are expected to be removed by the caller.
    """
    scored = records.select(
        "review_id", "app_id", "review",
        review_score("recommended", "author_playtime_forever", "votes_helpful").alias("review_score"))
    stats = scored.groupBy("app_id").agg(exact_mean("review_score").alias("app_avg_score"),
                                         F.max("review_score").alias("app_max_score"),
                                         F.count(F.lit(1)).alias("total_reviews"))
    joined = join_group_table(scored, stats, "app_id")
    return joined.select(
        "review_id",
        F.coalesce(blank_tabs("review"), F.lit("")).alias("review_text"),
        "app_id",
        round_half_away("review_score").alias("review_score"),
        round_half_away("app_avg_score").alias("app_avg_score"),
        round_half_away("app_max_score").alias("app_max_score"),
        F.col("total_reviews").cast("bigint").alias("total_reviews"))


def scored_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(scored rows, rows dropped for a missing score input)."""
    records = parse_lines(lines)
    dropped = records.where(missing_any(SCORE_INPUTS))
    return score_records(records.where(~missing_any(SCORE_INPUTS))), dropped


def scored_text(scored: DataFrame) -> DataFrame:
    """Headerless tab-separated lines, scores with three decimals; each line feed and carriage return in a text becomes a space."""
    formatted = scored.select(
        "review_id", F.translate("review_text", "\r\n", "  ").alias("review_text"), "app_id",
        *[format_decimal(c).alias(c) for c in ("review_score", "app_avg_score", "app_max_score")],
        "total_reviews")
    return formatted.select(text_line(SCORED_COLUMNS).alias("value"))


# --- profiles and relevancy ----------------------------------------------------------

def relevancy_of_records(records: DataFrame) -> DataFrame:
    """Profile and relevancy of typed records that have every input."""
    prepared = records.select(
        "review_id", "app_name", "language", "recommended", "steam_purchase", "received_for_free",
        "timestamp_updated", "weighted_vote_score", "comment_count",
        F.col("author_num_games_owned").alias("num_games_owned"),
        F.col("author_num_reviews").alias("num_reviews"),
        F.col("author_playtime_at_review").alias("playtime_at_review"))
    return with_relevancy(with_profile_features(prepared)).select(*RELEVANCY_COLUMNS)


def relevancy_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(relevancy rows, records dropped for a missing input)."""
    records = parse_lines(lines)
    dropped = records.where(missing_any(PROFILE_INPUTS))
    return relevancy_of_records(records.where(~missing_any(PROFILE_INPUTS))), dropped


def relevancy_text(rel: DataFrame) -> DataFrame:
    """``line`` with the five fields of each record separated by tabs, next to the values it was made of.

    Tabs and line breaks within a value become spaces, and numbers keep all of
    their digits, so a line can be read back without loss.
    """
    blank = [F.translate(name, "\t\n\r", "   ").alias(name) if kind == "string" else F.col(name) for name, kind in rel.dtypes]
    digits = [shortest_decimal(name).alias(f"_{name}") for name in ("relevancy", "profile_relevancy")]
    fields = ["app_name", "review_id", "profile", "_relevancy", "_profile_relevancy"]
    return rel.select(*blank).select("*", *digits).select(text_line(fields).alias("line"), *RELEVANCY_COLUMNS)


# --- queries over a data folder ----------------------------------------------------

def parse_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(tables.review_lines(spark, data_dir))


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return malformed_report(tables.review_lines(spark, data_dir))


def drop_marker_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_marker(tables.review_lines(spark, data_dir))


def score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_lines(tables.review_lines(spark, data_dir))[0]


def profile_relevancy_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that the relevancy job writes, with their values."""
    return relevancy_text(profile_relevancy(spark, data_dir))


def profile_relevancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return relevancy_lines(tables.review_lines(spark, data_dir))[0]
