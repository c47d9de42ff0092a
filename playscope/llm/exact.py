"""Exact duplicates by merging runs of text digests up a tree.

Each partition of the corpus makes a run: one row for every distinct digest in
it. In every round, ``FAN_IN`` neighbouring runs merge into one, keeping the
best row of each digest, until a single run is left. A merge is an aggregate on
(run, digest), so its rows are spread over all tasks, and a text repeated in a
third of the corpus meets itself a few runs at a time. Only digests, lengths
and ids move, never texts.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playscope.llm.text import as_bytes
from playscope.session import checkpoint_dir
from playscope.sources.tables import read_table

FAN_IN = 8
#: Characters that don't count when texts are compared: space, tab, line feed, vertical tab, form feed, return.
IGNORED = b" \t\n\v\f\r"


@F.arrow_udf(T.StructType().add("digest", T.BinaryType()).add("n_bytes", T.LongType()))
def _digest(texts: pa.Array) -> pa.Array:
    plain = [text.translate(None, IGNORED) for text in as_bytes(texts).to_pylist()]
    return pa.StructArray.from_arrays(
        [pa.array([hashlib.sha256(text).digest() for text in plain], pa.binary()),
         pa.array([len(text) for text in plain], pa.int64())], ["digest", "n_bytes"])


def merge_runs(runs: DataFrame, n_runs: int, fan_in: int = FAN_IN) -> DataFrame:
    """One row per (digest, n_bytes) with the smallest ``best`` and the sum of ``size``.

    ``runs`` has rows ``run, digest, n_bytes, best, size`` with runs numbered
    from 0. The byte length is compared along with the digest as a second proof
    that texts are equal.
    """
    while True:
        runs = (runs.groupBy("run", "digest", "n_bytes")
                .agg(F.min("best").alias("best"), F.sum("size").alias("size")))
        if n_runs <= 1:
            return runs.drop("run")
        runs = runs.withColumn("run", F.floor(F.col("run") / fan_in))
        n_runs = -(-n_runs // fan_in)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the row that stays for its text.

    Texts are equal when they are identical without ``IGNORED`` characters;
    null counts as empty. The row with the most characters stays, then the one
    with the smallest ``doc_id`` (null last), and one of rows that tie in both.
    Returns ``doc_id, text_hash, keep_id, group_size, kept, text_sha256``;
    ``text_hash`` is that of the original text and tells apart rows that share
    an id. Columns of ``docs`` other than ``doc_id`` and ``text`` aren't read.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    rows = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.spark_partition_id().alias("run"),
                        F.length(F.coalesce("text", F.lit(""))).alias("n"), _digest("text").alias("d"))
            .select("doc_id", "text_hash", "run", "d.digest", "d.n_bytes", "n",
                    F.monotonically_increasing_id().alias("row"))
            .checkpoint())  # rows and runs keep their numbers when a task is run again
    best = F.struct((-F.col("n")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    runs = rows.select("run", "digest", "n_bytes", best.alias("best"), F.lit(1).cast("long").alias("size"))
    n_runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    merged = merge_runs(runs, n_runs).select("digest", "n_bytes", "best", "size")
    # Answers go back by way of the runs, so that a text's many rows don't meet in one task.
    answers = rows.select("run", "digest", "n_bytes").distinct().join(merged, ["digest", "n_bytes"])
    return (rows.join(answers, ["run", "digest", "n_bytes"])
            .select("doc_id", "text_hash", F.col("best.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
                    (F.col("row") == F.col("best.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")))


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id and text are listed in ``kept`` (``doc_id, text_hash``), one for each."""
    listed = kept.select(F.col("doc_id").alias("_kept_id"), F.col("text_hash").alias("_kept_hash"))
    keyed = docs.withColumn("_hash", F.xxhash64("text"))
    found = keyed.join(listed, keyed["doc_id"].eqNullSafe(listed["_kept_id"])
                       & (keyed["_hash"] == listed["_kept_hash"]), "left_semi")
    same = Window.partitionBy("doc_id", "_hash").orderBy("doc_id")
    return found.withColumn("_copy", F.row_number().over(same)).where("_copy = 1").select(*docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays and how many copies there are."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).drop("text_hash")
