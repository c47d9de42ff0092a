"""Column names and types of the review export and the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of the reviewer struct in the typed export, in stored order.
AUTHOR_FIELDS = [
    ("steamid", T.LongType()),
    ("num_games_owned", T.LongType()),
    ("num_reviews", T.LongType()),
    ("playtime_forever", T.DoubleType()),
    ("playtime_last_two_weeks", T.DoubleType()),
    ("playtime_at_review", T.DoubleType()),
    ("last_played", T.LongType()),
]

# Top-level columns of the typed export, in stored order (author last).
REVIEW_FIELDS = [
    ("source_row", T.LongType()),
    ("app_id", T.LongType()),
    ("app_name", T.StringType()),
    ("review_id", T.LongType()),
    ("language", T.StringType()),
    ("review", T.StringType()),
    ("timestamp_created", T.LongType()),
    ("timestamp_updated", T.LongType()),
    ("recommended", T.BooleanType()),
    ("votes_helpful", T.LongType()),
    ("votes_funny", T.LongType()),
    ("weighted_vote_score", T.DoubleType()),
    ("comment_count", T.LongType()),
    ("steam_purchase", T.BooleanType()),
    ("received_for_free", T.BooleanType()),
    ("written_during_early_access", T.BooleanType()),
]

AUTHOR_TYPE = T.StructType([T.StructField(n, t) for n, t in AUTHOR_FIELDS])
REVIEW_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in REVIEW_FIELDS] + [T.StructField("author", AUTHOR_TYPE)])

# Header of the prepared tab-separated export: a blank name for the writer's
# row number, then the export columns with dotted author fields.
PREPARED_HEADER = [
    "", "source_row", "app_id", "app_name", "review_id", "language", "review",
    "timestamp_created", "timestamp_updated", "recommended", "votes_helpful",
    "votes_funny", "weighted_vote_score", "comment_count", "steam_purchase",
    "received_for_free", "written_during_early_access", "author.steamid",
    "author.num_games_owned", "author.num_reviews", "author.playtime_forever",
    "author.playtime_last_two_weeks", "author.playtime_at_review", "author.last_played",
]

# Flat, typed columns of a prepared line: the row number, then the export
# columns with author fields flattened as author_<field>.
FLAT_FIELDS = [("row_number", T.LongType())] + REVIEW_FIELDS + [
    (f"author_{n}", t) for n, t in AUTHOR_FIELDS]
FLAT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in FLAT_FIELDS])

FLAG_COLUMNS = ["recommended", "steam_purchase", "received_for_free",
                "written_during_early_access"]
NUMERIC_TYPES = (T.LongType, T.DoubleType)


def flat_name(header_name: str) -> str:
    """Column name for a header entry: dots become underscores, blank is the row number."""
    return "row_number" if header_name == "" else header_name.replace(".", "_")
