"""Full-text search over the published reviews.

An index lists for every term the reviews that use it, sorted by term, so that a
search reads only the parts of the files that hold its words. Reviews are
ranked by how often they use the words, weighed by how rare each word is and by
how long the review is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playscope.functions.text import analyzed_terms, distinct_terms
from playscope.operators.joins import bounded_broadcast
from playscope.operators.ranking import top_n
from playscope.plans.publish import publish, write_published
from playscope.session import scratch_path
from playscope.sources import tables

DEFAULT_QUERY = "great story"
#: How soon further uses of a word stop counting, and how much a review's length matters.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def write_index(published: DataFrame, path: str) -> None:
    """Index the published reviews under ``path``, replacing an earlier index.

    ``postings`` has a row ``term, review_id, uses, length`` for each term of a
    review, ``corpus`` one row with the number of reviews and their mean length
    in terms, reviews without terms left out. A common term spreads over several
    files.
    """
    terms = published.select("review_id", analyzed_terms("review_text").alias("terms"))
    postings = (terms.select("review_id", F.size("terms").alias("length"), F.explode("terms").alias("term"))
                .groupBy("term", "review_id", "length").agg(F.count(F.lit(1)).alias("uses")))
    (postings.repartitionByRange("term", "review_id").sortWithinPartitions("term", "review_id")
     .select("term", "review_id", "uses", "length").write.mode("overwrite").parquet(f"{path}/postings"))
    (terms.where(F.size("terms") > 0).agg(F.count(F.lit(1)).alias("reviews"), F.avg(F.size("terms")).alias("mean_length"))
     .write.mode("overwrite").parquet(f"{path}/corpus"))


def search(published: DataFrame, index: str, query: str = DEFAULT_QUERY, n: int = 10) -> DataFrame:
    """The ``n`` reviews that match ``query`` best: ``rank, review_id, app_id, review_text, score``.

    One of the words is enough. Case doesn't matter, accents do; ties go to the
    smaller ``review_id``. ``index`` is what ``write_index`` made of the same
    table.
    """
    spark = published.sparkSession
    words = spark.range(1).select(distinct_terms(F.lit(query)).alias("words")).first()["words"]
    corpus = spark.read.parquet(f"{index}/corpus").first()
    hits = spark.read.parquet(f"{index}/postings").where(F.col("term").isin(words))
    reviews_with = hits.groupBy("term").agg(F.count(F.lit(1)).alias("n"))  # as many rows as the query has words
    rarity = F.log1p((corpus["reviews"] - F.col("n") + 0.5) / (F.col("n") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(corpus["mean_length"])
    scores = (hits.join(bounded_broadcast(reviews_with), "term")
              .groupBy("review_id").agg(F.sum(rarity * F.col("uses") / (F.col("uses") + SATURATION * length)).alias("score")))
    best = top_n(scores, [F.col("score").desc(), F.col("review_id")], n)
    return (published.select("review_id", "app_id", "review_text").join(bounded_broadcast(best), "review_id")
            .select(F.col("rank").cast("int").alias("rank"), "review_id", "app_id", "review_text", "score"))


def search_reviews(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Publish the reviews, index them and search the index."""
    path = scratch_path(spark, "searchable")
    write_published(publish(tables.game_reviews(spark, data_dir), tables.cluster_assignments(spark, data_dir)), f"{path}/reviews")
    published = spark.read.parquet(f"{path}/reviews")
    write_index(published, f"{path}/index")
    return search(published, f"{path}/index", query)
