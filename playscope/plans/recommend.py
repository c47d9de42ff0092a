"""Games for reviewers: what people who like the same games like as well.

Two games are similar when many reviewers like both, compared with how many
like each. A reviewer is offered the games most similar to all they like.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playscope.operators.ranking import top_n_per_group
from playscope.operators.records import current_reviews
from playscope.plans.trends import both_ways, liked_pairs
from playscope.session import scratch_path
from playscope.sources import tables

#: Reviewers and candidate games that meet in one group, about.
REVIEWERS_AT_ONCE = 20_000
GAMES_AT_ONCE = 500
#: Sets of verdicts whose scores are held in memory at a time.
TASTES_AT_ONCE = 1_000


def reviewer_games(reviews: DataFrame) -> DataFrame:
    """``steamid, app_id, liked``: the games of every known reviewer; one recommending review is enough to like a game."""
    current = current_reviews(reviews, columns=["app_id", "recommended", "author.steamid"])
    return (current.where(F.col("author.steamid").isNotNull())
            .groupBy(F.col("author.steamid").alias("steamid"), "app_id").agg(F.bool_or("recommended").alias("liked")))


def similar_games(likes: DataFrame) -> DataFrame:
    """``app_id, other_app_id, similarity`` of all games with a common reviewer, in both directions.

    The similarity is the number of reviewers who like both games over the
    geometric mean of the numbers who like each.
    """
    fans = likes.groupBy("app_id").agg(F.count(F.lit(1)).cast("double").alias("fans"))
    others = fans.select(F.col("app_id").alias("other_app_id"), F.col("fans").alias("other_fans"))
    similarity = F.col("n_common") / F.sqrt(F.col("fans") * F.col("other_fans"))
    pairs = liked_pairs(likes).join(fans, "app_id").join(others, "other_app_id")
    return both_ways(pairs.select("app_id", "other_app_id", similarity.alias("similarity")))


def best_games(tastes: pd.DataFrame, near: pd.DataFrame, n: int) -> pd.DataFrame:
    """``taste, app_id, score``: the ``n`` best games of ``near`` for every taste, ties to the smaller id.

    ``tastes`` has rows ``taste, app_id, liked``; none of a taste's games is offered to it.
    """
    out = [pd.DataFrame({"taste": pd.Series(dtype=object), "app_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})]
    if tastes.empty or near.empty:
        return out[0]
    games, game = np.unique(tastes["app_id"].to_numpy(), return_inverse=True)
    offers, offer = np.unique(near["other_app_id"].to_numpy(), return_inverse=True)
    near_games = near["app_id"].to_numpy()
    at = np.minimum(np.searchsorted(games, near_games), len(games) - 1)
    known = games[at] == near_games
    similarity = np.zeros((len(games), len(offers)))
    similarity[at[known], offer[known]] = near["similarity"].to_numpy()[known]
    own = np.minimum(np.searchsorted(offers, games), len(offers) - 1)
    offered = offers[own] == games

    taste, names = pd.factorize(tastes["taste"])
    order = np.argsort(taste, kind="stable")
    taste, game, liked = taste[order], game[order], tastes["liked"].to_numpy(dtype=bool)[order]
    for first in range(0, len(names), TASTES_AT_ONCE):
        rows = slice(*np.searchsorted(taste, [first, first + TASTES_AT_ONCE]))
        who, what, likes = taste[rows] - first, game[rows], liked[rows]
        scores = np.zeros((min(TASTES_AT_ONCE, len(names) - first), len(offers)))
        if likes.any():
            fans, starts = np.unique(who[likes], return_index=True)
            scores[fans] = np.add.reduceat(similarity[what[likes]], starts, axis=0)
        reviewed = offered[what]
        scores[who[reviewed], own[what[reviewed]]] = 0
        scores = np.round(scores, 9)
        best = np.argsort(-scores, axis=1, kind="stable")[:, :n]
        score = np.take_along_axis(scores, best, axis=1)
        row, place = np.nonzero(score > 0)
        out.append(pd.DataFrame({"taste": names[first + row], "app_id": offers[best[row, place]], "score": score[row, place]}))
    return pd.concat(out[1:], ignore_index=True)


def recommend(games: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best games for every reviewer that they haven't reviewed: ``steamid, app_id, score, rank``.

    ``games`` is what ``reviewer_games`` returns. The score adds up a game's
    similarities to all games the reviewer likes, rounded to 9 decimals; ties go
    to the smaller ``app_id``. Most reviewers share their verdicts on games with
    many others, so games are ranked once for each set of verdicts. Sets of
    verdicts and candidate games are dealt into blocks, and every two blocks meet
    in a group of their own, which passes on the best games only.
    """
    sizes = games.agg(F.approx_count_distinct("steamid").alias("reviewers"), F.approx_count_distinct("app_id").alias("games")).first()
    parts, blocks = sizes["reviewers"] // REVIEWERS_AT_ONCE + 1, sizes["games"] // GAMES_AT_ONCE + 1

    def every(count):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    verdicts = F.sort_array(F.collect_list(F.struct("app_id", "liked")))  # at most one entry for each game there is
    reviewers = (games.groupBy("steamid").agg(verdicts.alias("games"))
                 .withColumn("taste", F.sha2(F.to_json("games"), 256)))
    tastes = (reviewers.groupBy("taste").agg(F.any_value("games").alias("games"))
              .select("taste", F.pmod(F.xxhash64("taste"), F.lit(parts)).alias("part"), F.inline("games"))
              .withColumn("block", every(blocks)))
    near = (similar_games(games.where("liked").select("steamid", "app_id"))
            .withColumn("block", F.pmod(F.xxhash64("other_app_id"), F.lit(blocks)))
            .withColumn("part", every(parts)))
    scores = (tastes.groupBy("part", "block").cogroup(near.groupBy("part", "block"))
              .applyInPandas(lambda some, others: best_games(some, others, n), "taste string, app_id long, score double"))
    best = top_n_per_group(scores, "taste", [F.col("score").desc(), F.col("app_id")], n)
    return (reviewers.select("steamid", "taste").join(best, "taste")
            .select("steamid", "app_id", "score", F.col("rank").cast("int").alias("rank")))


def recommend_games(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_path(spark, "reviewer-games")  # read by several branches of the plan
    reviewer_games(tables.game_reviews(spark, data_dir)).write.parquet(path)
    return recommend(spark.read.parquet(path))


# --- the same result in DuckDB SQL ---------------------------------------------------

RECOMMEND_GAMES_SQL = """
WITH latest AS (
  SELECT * FROM game_reviews WHERE review_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY timestamp_updated DESC, source_row DESC) = 1),
games AS (SELECT author.steamid AS steamid, app_id, bool_or(recommended) AS liked FROM latest
          WHERE author.steamid IS NOT NULL GROUP BY 1, 2),
likes AS (SELECT steamid, app_id FROM games WHERE liked),
fans AS (SELECT app_id, count(*) AS n FROM likes GROUP BY 1),
common AS (SELECT a.app_id AS g, b.app_id AS h, count(*) AS n
           FROM likes a JOIN likes b ON a.steamid = b.steamid AND a.app_id <> b.app_id GROUP BY 1, 2),
alike AS (SELECT g, h, common.n / sqrt(fg.n::DOUBLE * fh.n) AS similarity
            FROM common JOIN fans fg ON fg.app_id = g JOIN fans fh ON fh.app_id = h),
scores AS (SELECT steamid, g AS app_id, round(sum(similarity), 9) AS score
           FROM likes JOIN alike ON h = likes.app_id GROUP BY 1, 2)
SELECT steamid, app_id, score,
       CAST(row_number() OVER (PARTITION BY steamid ORDER BY score DESC, app_id) AS INTEGER) AS rank
FROM scores ANTI JOIN games USING (steamid, app_id)
WHERE score > 0 QUALIFY rank <= 10
"""
