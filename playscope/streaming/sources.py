"""Streaming sources of review records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playscope.schemas import REVIEW_SCHEMA


def review_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Typed review records arriving as Parquet files under ``path``.

    Files are taken oldest first, ``files_per_batch`` per micro-batch. Jobs
    that depend on export order expect files to arrive in increasing
    ``source_row`` order (copies of one source row may straddle two files).
    """
    return (spark.readStream.schema(REVIEW_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))
