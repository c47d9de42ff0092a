"""Batch-keyed output folders written by foreachBatch sinks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the batch replaces them."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_log(spark: SparkSession, root: str, schema: T.StructType,
             before: int | None = None) -> DataFrame:
    """All batches written under ``root`` (with ``batch_id``), optionally only
    those before a batch; empty with ``schema`` when nothing was written."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        df = spark.read.schema(full).parquet(root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], full)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def run_available(writer, checkpoint: str, trigger: dict | None = None):
    """Start the query with its checkpoint. By default it processes everything
    available now in micro-batches and stops; with ``trigger`` (for example
    ``{"processingTime": "1 minute"}``) it keeps running and the query
    handle is returned."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        return writer.trigger(**trigger).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def latest_committed(spark: SparkSession, progress_root: str, before: int):
    """The greatest batch id below ``before`` whose progress row was written, or None.

    As a rule that is the one just before, which is looked up first; other marks
    are only read if it isn't there.
    """
    mark = T.StructType([T.StructField("done", T.BooleanType())])
    try:
        if spark.read.schema(mark).parquet(batch_path(progress_root, before - 1)).first():
            return before - 1
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    marks = read_log(spark, progress_root, mark, before=before)
    row = marks.agg(F.max("batch_id").alias("b")).first()
    return None if row is None else row["b"]


def mark_committed(spark: SparkSession, progress_root: str, batch_id: int) -> None:
    """Record that every output of a batch is complete."""
    write_batch(spark.createDataFrame([(True,)], "done boolean"), progress_root, batch_id)
