"""Tables of current records that micro-batches keep up to date.

A table is split into parts by a hash of its key. A batch reads and rewrites
only the parts that hold its keys; all others stay in the files where an earlier
batch wrote them. A list of the parts and their latest versions is written with
every batch, so a replayed batch starts from the same state again.

    <root>/rows/batch_id=<n>/part=<p>   part p as batch n left it
    <root>/parts/batch_id=<n>           the version of every part after batch n
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playscope.operators.records import latest_records
from playscope.streaming.logs import batch_path, write_batch

#: Parts of a new table. Choose so many that a part holds some hundred megabytes, and that a batch misses most of them.
PARTS = 16

_VERSIONS = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("version", T.LongType())])


def _versions(spark: SparkSession, root: str, batch_id: int | None, parts: int) -> dict[int, int | None]:
    """The batch that wrote each part last, None for parts without rows."""
    if batch_id is None:
        return dict.fromkeys(range(parts))
    rows = spark.read.schema(_VERSIONS).parquet(batch_path(f"{root}/parts", batch_id)).collect()
    return {row["part"]: row["version"] for row in rows}


def _read(spark: SparkSession, root: str, versions: dict[int, int | None], schema: T.StructType) -> DataFrame:
    paths = [f"{batch_path(f'{root}/rows', version)}/part={part}" for part, version in versions.items() if version is not None]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_current(spark: SparkSession, root: str, batch_id: int | None, schema: T.StructType) -> DataFrame:
    """The whole table after a batch; empty for None."""
    return _read(spark, root, _versions(spark, root, batch_id, 0), schema)


def merge_latest(batch: DataFrame, root: str, batch_id: int, previous: int | None, key: str, order: Sequence[str],
                 payload: Sequence[str] = (), parts: int = PARTS, count_as: str | None = None) -> DataFrame:
    """Merge a batch into the table at ``root`` and return the rows that changed.

    The row of a key with the greatest ``order`` values is current; copies and
    older versions change nothing. ``previous`` is the last complete batch, None
    for the first one. Changed rows have the columns of ``batch`` and
    ``replaced``: the ``payload`` (``order`` if not named) of the version before,
    null for a new key.
    ``parts`` counts for a new table only. ``count_as`` adds the number of all
    rows that ever came for a key, copies and older versions included.
    """
    spark = batch.sparkSession
    payload = payload or order
    versions = _versions(spark, root, previous, parts)
    part = F.pmod(F.xxhash64(key), F.lit(len(versions))).cast("int").alias("part")
    touched = [row["part"] for row in batch.where(F.col(key).isNotNull()).select(part).distinct().collect()]  # one row for each part
    newest = latest_records(batch, key, order, count_as=count_as)

    replaced = T.StructType([T.StructField(name, batch.schema[name].dataType) for name in payload])
    counted = [T.StructField(count_as, T.LongType())] if count_as else []
    stored = T.StructType([*batch.schema.fields, *counted, T.StructField("replaced", replaced), T.StructField("since", T.LongType())])
    old = _read(spark, root, {part: versions[part] for part in touched}, stored)
    # Both sides are dealt by part, as they are written, so wide rows move once.
    fields = [*order, *[c for c in newest.columns if c not in order]]
    sides = (old.select(part, F.col(key).alias("_key"), F.struct(*fields, "since").alias("old"), F.lit(None).alias("new"))
             .unionByName(newest.select(part, F.col(key).alias("_key"), F.lit(None).alias("old"), F.struct(*fields).alias("new"))))
    both = sides.repartition("part").groupBy("part", "_key").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    changed = F.col("new").isNotNull() & (F.col("old").isNull() | (F.struct(*[f"new.{c}" for c in order])
                                                                   > F.struct(*[f"old.{c}" for c in order])))
    before = F.when(F.col("changed") & F.col("old").isNotNull(), F.struct(*[F.col(f"old.{c}").alias(c) for c in payload]))
    total = [(F.coalesce(f"old.{count_as}", F.lit(0)) + F.coalesce(f"new.{count_as}", F.lit(0))).alias(count_as)] if count_as else []
    rows = both.withColumn("changed", changed).select(
        *[F.when(F.col("changed"), F.col("new")[c]).otherwise(F.col("old")[c]).alias(c) for c in batch.columns], *total,
        before.cast(replaced).alias("replaced"),
        F.when(F.col("changed"), F.lit(batch_id)).otherwise(F.col("old.since")).cast("long").alias("since"), "part")
    rows.write.mode("overwrite").partitionBy("part").parquet(batch_path(f"{root}/rows", batch_id))
    versions.update(dict.fromkeys(touched, batch_id))
    write_batch(spark.createDataFrame(list(versions.items()), _VERSIONS).coalesce(1), f"{root}/parts", batch_id)
    written = _read(spark, root, dict.fromkeys(touched, batch_id), stored)
    return written.where(F.col("since") == batch_id).drop("since")
