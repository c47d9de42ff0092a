"""How games relate and develop: games liked by the same reviewers, and verdicts by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playscope.operators.ranking import top_n_per_group
from playscope.operators.records import current_reviews
from playscope.sources import tables

#: Groups into which a reviewer's games are dealt, so that a very active reviewer's pairs are made by many tasks.
GAME_GROUPS = 64


def liked_pairs(likes: DataFrame, groups: int = GAME_GROUPS) -> DataFrame:
    """``app_id, other_app_id, n_common`` for every two games liked by a reviewer in common, the smaller id first.

    ``likes`` has rows ``steamid, app_id``; repeated ones count once. A
    reviewer's games are dealt into groups, and every two groups are paired by a
    task of their own. Counts are added up before they move.
    """
    dealt = (likes.groupBy("steamid", F.pmod(F.xxhash64("app_id"), F.lit(groups)).alias("group"))
             .agg(F.collect_set("app_id").alias("games")))
    other = dealt.select("steamid", F.col("group").alias("other_group"), F.col("games").alias("other_games"))
    met = (dealt.join(other, "steamid").where("group <= other_group")
           .repartition("steamid", "group", "other_group"))
    pairs = (met.select("group", "other_group", "other_games", F.explode("games").alias("a"))
             .select("group", "other_group", "a", F.explode("other_games").alias("b"))
             .where("group < other_group or a < b"))
    return (pairs.groupBy(F.least("a", "b").alias("app_id"), F.greatest("a", "b").alias("other_app_id"))
            .agg(F.count(F.lit(1)).alias("n_common")))


def both_ways(pairs: DataFrame) -> DataFrame:
    """Every pair of ``liked_pairs`` twice, once from each game's side."""
    sides = F.array(F.struct("app_id", "other_app_id"),
                    F.struct(F.col("other_app_id").alias("app_id"), F.col("app_id").alias("other_app_id")))
    return pairs.select(F.inline(sides), *[c for c in pairs.columns if c not in ("app_id", "other_app_id")])


def co_reviewed(reviews: DataFrame, n: int = 10) -> DataFrame:
    """For every game the ``n`` others that most of the same reviewers recommend, ties to the smaller id."""
    current = current_reviews(reviews, columns=["app_id", "recommended", "author.steamid"])
    likes = current.where(F.col("recommended") & F.col("author.steamid").isNotNull()).select("author.steamid", "app_id")
    both = both_ways(liked_pairs(likes))
    ranked = top_n_per_group(both, "app_id", [F.col("n_common").desc(), F.col("other_app_id")], n)
    return ranked.select("app_id", "other_app_id", "n_common", F.col("rank").cast("int").alias("rank"))


def monthly_trend(reviews: DataFrame) -> DataFrame:
    """Reviews and share recommended for every game and month from its first review to its last, and since its first.

    A review belongs to the UTC month in which it was created. Months without
    reviews have counts of 0 and a null ``recommended_share``.
    """
    current = current_reviews(reviews, columns=["app_id", "recommended", "timestamp_created"])
    day = F.date_from_unix_date(F.floor(F.col("timestamp_created") / 86400).cast("int"))
    counts = (current.groupBy("app_id", F.trunc(day, "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("n_reviews"), F.count_if("recommended").alias("n_recommended")))
    months = F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))
    calendar = counts.groupBy("app_id").agg(months.alias("months")).select("app_id", F.explode("months").alias("month"))
    since_first = Window.partitionBy("app_id").orderBy("month")  # a row for each month of a game
    total = F.sum("n_reviews").over(since_first)
    return (calendar.join(counts, ["app_id", "month"], "left").fillna(0, ["n_reviews", "n_recommended"])
            .select("app_id", "month", "n_reviews", "n_recommended",
                    F.try_divide("n_recommended", "n_reviews").alias("recommended_share"), total.alias("total_reviews"),
                    (F.sum("n_recommended").over(since_first) / total).alias("total_share")))


def co_reviewed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return co_reviewed(tables.game_reviews(spark, data_dir))


def game_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_trend(tables.game_reviews(spark, data_dir))


# --- the same results in DuckDB SQL --------------------------------------------------

_CURRENT = """
WITH latest AS (
  SELECT * FROM game_reviews WHERE review_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY timestamp_updated DESC, source_row DESC) = 1)
"""

CO_REVIEWED_GAMES_SQL = _CURRENT + """
, likes AS (SELECT DISTINCT author.steamid AS steamid, app_id FROM latest
            WHERE recommended AND author.steamid IS NOT NULL),
pairs AS (SELECT a.app_id, b.app_id AS other_app_id, count(*) AS n_common
          FROM likes a JOIN likes b ON a.steamid = b.steamid AND a.app_id <> b.app_id GROUP BY 1, 2)
SELECT *, CAST(row_number() OVER (PARTITION BY app_id ORDER BY n_common DESC, other_app_id) AS INTEGER) AS rank
FROM pairs QUALIFY rank <= 10
"""

GAME_MONTHLY_TREND_SQL = _CURRENT + """
, counts AS (SELECT app_id, CAST(date_trunc('month', make_timestamp(timestamp_created * 1000000)) AS DATE) AS month,
                    count(*) AS n_reviews, count(*) FILTER (recommended) AS n_recommended
             FROM latest GROUP BY 1, 2),
months AS (SELECT app_id, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
           FROM counts GROUP BY app_id),
filled AS (SELECT app_id, month, coalesce(n_reviews, 0) AS n_reviews, coalesce(n_recommended, 0) AS n_recommended
           FROM months LEFT JOIN counts USING (app_id, month))
SELECT app_id, month, n_reviews, n_recommended,
       CASE WHEN n_reviews > 0 THEN n_recommended / n_reviews END AS recommended_share,
       CAST(sum(n_reviews) OVER w AS BIGINT) AS total_reviews,
       sum(n_recommended) OVER w / sum(n_reviews) OVER w AS total_share
FROM filled WINDOW w AS (PARTITION BY app_id ORDER BY month)
"""
