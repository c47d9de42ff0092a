"""Word vectors learned from the reviews themselves, in every language they are written in.

Words are described by the words used near them. A table says how much more
often than by chance two words meet; its strongest directions, found by
repeated multiplication, become the vectors. Both the table and the vectors
stay spread over the cluster, however many words there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playscope.functions.text import embedding_tokens
from playscope.operators.records import current_reviews
from playscope.session import scratch_path
from playscope.sources import tables
from playscope.sources.exports import scan_reviews

DIMENSION = 25
#: Words used less often get no vector.
MIN_USES = 5
#: How many words further on still count as near.
REACH = 5
#: Multiplications; more of them separate the directions more sharply.
TURNS = 4
#: Weight of a word's own vector in each turn, so that words that meet no other keep theirs.
SELF_WEIGHT = 1.0


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def nearby_words(texts: DataFrame, reach: int = REACH) -> DataFrame:
    """``word, other, n``: how often two different words stand within ``reach`` of each other, in both directions."""
    spots = F.transform("tokens", lambda word, i: F.struct(word.alias("word"), F.slice("tokens", i + 2, reach).alias("next")))
    met = (texts.select(F.inline(spots)).select("word", F.explode("next").alias("other")).where("word != other")
           .groupBy(F.least("word", "other").alias("a"), F.greatest("word", "other").alias("b"))
           .agg(F.count(F.lit(1)).alias("n")))
    sides = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("other")),
                    F.struct(F.col("b").alias("word"), F.col("a").alias("other")))
    return met.select(F.inline(sides), "n")


def association(met: DataFrame, words: DataFrame) -> DataFrame:
    """``word, other, weight`` for pairs of ``words`` that meet more often than by chance: the logarithm of how much more."""
    known = words.select("word")
    met = met.join(known, "word").join(known.withColumnRenamed("word", "other"), "other")
    meetings = met.groupBy("word").agg(F.sum("n").cast("double").alias("all"))
    total = meetings.agg(F.sum("all")).first()[0]
    others = meetings.select(F.col("word").alias("other"), F.col("all").alias("other_all"))
    weight = F.log(F.col("n") * F.lit(total) / F.col("all") / F.col("other_all"))
    return (met.join(meetings, "word").join(others, "other")
            .select("word", "other", weight.alias("weight")).where("weight > 0"))


def independent(vectors: DataFrame) -> DataFrame:
    """The vectors turned and stretched so that their dimensions are uncorrelated and equally long."""
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((DIMENSION, DIMENSION))
        for batch in batches:
            block = np.array(batch["vector"].tolist()).reshape(-1, DIMENSION)
            total += block.T @ block
        yield pd.DataFrame({"at": np.arange(total.size), "value": total.ravel()})

    sums = (vectors.select("vector").mapInPandas(products, "at int, value double")
            .groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect())  # one number for two dimensions
    lengths, axes = np.linalg.eigh(np.array([row["value"] for row in sums]).reshape(DIMENSION, DIMENSION))
    used = lengths > lengths.max() * 1e-12
    turn = axes * np.where(used, 1 / np.sqrt(np.where(used, lengths, 1)), 0)

    @F.pandas_udf("array<double>")
    def turned(column: pd.Series) -> pd.Series:
        return pd.Series(list(np.array(column.tolist()).reshape(-1, DIMENSION) @ turn))

    return vectors.select("word", turned("vector").alias("vector"))


def multiplied(weights: DataFrame, vectors: DataFrame) -> DataFrame:
    """For every word the sum of the vectors of the words it meets, by weight, and its own."""
    met = weights.join(vectors.withColumnRenamed("word", "other"), "other").select("word", "weight", "vector")
    own = vectors.select("word", F.lit(SELF_WEIGHT).alias("weight"), "vector")
    sums = [F.sum(F.col("weight") * F.col("vector")[i]) for i in range(DIMENSION)]
    return met.unionByName(own).groupBy("word").agg(F.array(*sums).alias("vector"))


def train(reviews: DataFrame, min_uses: int = MIN_USES) -> DataFrame:
    """``word, n, vector`` for every token used at least ``min_uses`` times in the current reviews.

    Vectors have 25 dimensions and length 1; the same reviews give the same
    vectors but for rounding.
    """
    texts = _stored(current_reviews(reviews, columns=["review"]).select(embedding_tokens("review").alias("tokens")), "review-tokens")
    words = _stored(texts.select(F.explode("tokens").alias("word")).groupBy("word")
                    .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_uses), "words")
    if words.isEmpty():
        return words.withColumn("vector", F.array().cast("array<float>"))
    weights = _stored(association(_stored(nearby_words(texts), "nearby-words"), words), "word-weights")
    start = F.transform(F.sequence(F.lit(1), F.lit(DIMENSION)), lambda i: F.xxhash64("word", i) / F.lit(2.0 ** 63))
    vectors = words.select("word", start.alias("vector"))
    for _ in range(TURNS):
        vectors = _stored(multiplied(weights, independent(vectors)), "turned-vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    unit = F.transform("vector", lambda x: x / F.col("length")).cast("array<float>")
    return words.join(vectors.withColumn("length", length), "word").select("word", "n", unit.alias("vector"))


def train_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return train(tables.game_reviews(spark, data_dir))


def run_train_word_vectors(spark: SparkSession, reviews_path: str, out_path: str) -> dict[str, int]:
    """Write ``word, vector`` to a new folder, ready for the embedding jobs; report the number of words."""
    train(scan_reviews(spark, reviews_path)).select("word", "vector").write.parquet(out_path)
    return {"words": spark.read.parquet(out_path).count()}
