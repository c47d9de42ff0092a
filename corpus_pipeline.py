"""Clean a text corpus: drop poor, repeated and leaked documents, then mix the sources.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the
stage before it kept, and returns documents with the same columns; the last
one adds ``copy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playscope.llm.decontaminate import quoted_items
from playscope.llm.exact import exact_duplicates, keep_rows
from playscope.llm.mixing import mix_sources
from playscope.llm.quality import accepted, fit_quality
from playscope.llm.simhash import near_duplicates
from playscope.session import scratch_path
from playscope.sources.tables import read_table


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.where(accepted(docs["text"], model))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every text."""
    return keep_rows(docs, exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return keep_rows(docs, near_duplicates(docs).where("kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that quote no benchmark text."""
    return docs.where(F.size(quoted_items(docs["text"], read_table(spark, data_dir, "benchmark"))) == 0)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned until every source has its target share, in random order."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", drop_poor),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, each written to the shared scratch folder before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
