"""Verdicts judged from texts alone, to find reviews whose text and verdict disagree."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playscope.functions.text import distinct_terms
from playscope.operators.records import current_reviews
from playscope.session import scratch_path
from playscope.sources import tables

#: Groups of reviews; each is judged by what all the others teach.
FOLDS = 3
#: Terms are told apart by a hash with so many values, which bounds the model.
TERM_SLOTS = 1 << 17
#: Keeps terms that few reviews use from deciding alone.
PENALTY = 0.03
#: A fit ends when a round improves it by less than this share.
TOLERANCE = 1e-4


def judged(rows: DataFrame, lessons: DataFrame) -> DataFrame:
    """``rows`` with the ``probability`` that their terms recommend a game, as ``lessons`` have it; null without any."""
    if lessons.isEmpty():
        return rows.withColumn("probability", F.lit(None).cast("double"))
    learner = LogisticRegression(featuresCol="terms", labelCol="label", regParam=PENALTY, tol=TOLERANCE,
                                 family="binomial", standardization=False, probabilityCol="probabilities")
    path = scratch_path(rows.sparkSession, "verdict-model")
    # A fitted model holds its session, which workers can't be sent once rows were observed in it; a stored one doesn't.
    learner.fit(lessons.select("terms", F.col("recommended").cast("double").alias("label"))).save(path)
    model = LogisticRegressionModel.load(path)
    return model.transform(rows).withColumn("probability", vector_to_array("probabilities")[1])


def predict(current: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``review_id, recommended, fold, probability`` for one current record of every review.

    ``review_id`` alone decides the fold. No review takes part in judging its
    own fold, so a wrong verdict can't confirm itself. Texts without terms are
    all judged alike.
    """
    spark = current.sparkSession
    fold = F.pmod(F.xxhash64("review_id"), F.lit(folds)).cast("int")
    terms = current.select("review_id", "recommended", fold.alias("fold"), distinct_terms("review").alias("words"))
    hashed = HashingTF(numFeatures=TERM_SLOTS, binary=True, inputCol="words", outputCol="terms").transform(terms)
    path = scratch_path(spark, "review-terms")  # every fit reads it many times
    hashed.drop("words").write.partitionBy("fold").parquet(path)
    rows = spark.read.schema(hashed.drop("words").schema).parquet(path)
    parts = [judged(rows.where(F.col("fold") == i), rows.where(F.col("fold") != i)) for i in range(folds)]
    return reduce(DataFrame.unionByName, [part.select("review_id", "recommended", "fold", "probability") for part in parts])


def predict_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict(current_reviews(tables.game_reviews(spark, data_dir), columns=["review", "recommended"]))
