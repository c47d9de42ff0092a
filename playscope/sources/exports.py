"""Job inputs in the form they come in: typed Parquet, or the text that exports and jobs write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playscope.schemas import AUTHOR_FIELDS, REVIEW_FIELDS
from playscope.sources.delimited import scan_csv, typed_field


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Whether the first file under ``path`` is Parquet, by its name; only the listing is read."""
    first = spark.read.format("binaryFile").load(path).select("path").first()
    return first is None or first["path"].endswith(".parquet")


def scan_reviews(spark: SparkSession, path: str) -> DataFrame:
    """The typed review export, from Parquet or from a CSV export.

    A CSV export names reviewer fields ``author.<field>``, and its first column,
    whose name is blank, numbers the rows; without it copies couldn't be told
    from other rows. Other columns it lacks and values that don't parse are null.
    """
    if is_parquet(spark, path):
        return spark.read.parquet(path)
    raw = scan_csv(spark, path, infer=False)
    if "source_row" not in raw.columns:
        if "_c0" not in raw.columns:
            raise ValueError(f"{path} has neither a source_row column nor a blank first one that numbers the rows")
        raw = raw.withColumnRenamed("_c0", "source_row")

    def field(name, dtype, column):
        value = F.col(f"`{column}`") if column in raw.columns else F.lit(None).cast("string")
        return typed_field(value, dtype).cast(dtype).alias(name)

    author = F.struct(*[field(name, dtype, f"author.{name}") for name, dtype in AUTHOR_FIELDS])
    return raw.select(*[field(name, dtype, name) for name, dtype in REVIEW_FIELDS], author.alias("author"))


def scan_assignments(spark: SparkSession, path: str) -> DataFrame:
    """``review_id, cluster_id`` from Parquet or from the CSV that the cluster job writes."""
    if is_parquet(spark, path):
        return spark.read.parquet(path)
    return spark.read.schema("review_id long, cluster_id int").csv(path, header=True)
