"""Word-vector tables: Parquet (word, vector) or GloVe-style text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playscope.sources.exports import is_parquet


def scan_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    """(word, vector array<float>) from a Parquet table or a text file of
    'word v1 v2 ...' lines (one vector per line, values separated by spaces)."""
    if is_parquet(spark, path):
        return spark.read.parquet(path).select("word", F.col("vector").cast("array<float>"))
    parts = F.split(F.col("value"), " ", -1)
    return (spark.read.text(path)
            .where(F.length(F.trim("value")) > 0)
            .select(parts[0].alias("word"),
                    F.slice(parts, 2, F.size(parts) - 1).cast("array<float>").alias("vector")))
