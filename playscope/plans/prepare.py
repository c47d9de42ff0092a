"""Preparing the export: one language, cleaned text, first rows in export order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playscope.functions.text import strip_control_chars
from playscope.operators.ranking import first_rows, number_rows
from playscope.schemas import AUTHOR_FIELDS, PREPARED_HEADER, REVIEW_FIELDS
from playscope.sources import tables

PREPARE_LIMIT = 2_000_000


def prepare(reviews: DataFrame, language: str = "english", n: int | None = PREPARE_LIMIT,
            replacement: str = "") -> DataFrame:
    """Rows in ``language`` (exact match), numbered from 0 in source_row order,
    the first ``n`` kept, author fields flattened and line feeds, carriage
    returns and tabs deleted from the text (null text stays null)."""
    rows = reviews.where(F.col("language") == language)
    if n is not None:
        rows = first_rows(rows, "source_row", n)
    flat = rows.select(
        *[strip_control_chars("review", replacement).alias("review") if name == "review"
          else F.col(name) for name, _ in REVIEW_FIELDS],
        *[F.col(f"author.{name}").alias(f"author_{name}") for name, _ in AUTHOR_FIELDS])
    numbered = number_rows(flat, [F.col("source_row").asc()])
    ordered = ["row_number"] + [name for name, _ in REVIEW_FIELDS] + [
        f"author_{name}" for name, _ in AUTHOR_FIELDS]
    return numbered.select(*ordered)


def write_prepared(prepared: DataFrame, path: str) -> None:
    """Tab-separated UTF-8 parts in row order, which joined together are one file with one header.

    The first part holds the export header (blank name for the row number,
    dotted author fields), so join the parts before a reader that takes the first
    line of every file for a header. Fields holding a tab, double quote or line break are
    quoted with inner quotes doubled; nulls and empty strings are written as
    empty fields.

    ``prepare`` numbers rows with a distributed sort, so each of its
    partitions already holds a consecutive run of row numbers and part files
    come out in order without another shuffle. Fails if ``path`` exists.
    """
    options = {"sep": "\t", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    rows = (prepared.sortWithinPartitions("row_number")
            .select(F.to_csv(F.struct(*prepared.columns), options).alias("value")))
    header = prepared.sparkSession.createDataFrame([("\t".join(PREPARED_HEADER),)], "value string").coalesce(1)
    header.union(rows).write.text(path)


def prepare_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(tables.game_reviews(spark, data_dir))


# --- the same result in DuckDB SQL (whole table, no cut) ------------------------------

PREPARE_REVIEWS_SQL = """
SELECT row_number() OVER (ORDER BY source_row) - 1 AS row_number,
       source_row, app_id, app_name, review_id, language,
       replace(replace(replace(review, chr(10), ''), chr(13), ''), chr(9), '') AS review,
       timestamp_created, timestamp_updated, recommended, votes_helpful, votes_funny,
       weighted_vote_score, comment_count, steam_purchase, received_for_free,
       written_during_early_access,
       author.steamid AS author_steamid, author.num_games_owned AS author_num_games_owned,
       author.num_reviews AS author_num_reviews, author.playtime_forever AS author_playtime_forever,
       author.playtime_last_two_weeks AS author_playtime_last_two_weeks,
       author.playtime_at_review AS author_playtime_at_review,
       author.last_played AS author_last_played
FROM game_reviews WHERE language = 'english'
"""
