"""Top-k lists, per-group top-n and exact global row numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playscope.session import checkpoint_dir


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with their 1-based rank.

    Planned as a top-k (each partition keeps n rows), so only n rows per
    partition ever move; the rank is numbered over those n rows.
    """
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(df: DataFrame, group: str | Sequence[str], order: Sequence[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group by ``order``, ranked 1..n.

    ``row_number() <= n`` is planned with a partial group limit before the
    shuffle, so a huge group sends at most n rows per partition.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def bucket_sizes_ranked(df: DataFrame, key: str, n: int, size_col: str = "doc_count") -> DataFrame:
    """The ``n`` most common values of ``key`` (nulls skipped): key, size, rank.

    Ordered by size descending, then key ascending.
    """
    sizes = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(size_col))
    return top_n(sizes, [F.col(size_col).desc(), F.col(key).asc()], n)


_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _partition_table(spark, rows, schema: str) -> DataFrame:
    """A small per-partition table (one row per partition), broadcast when joined."""
    return F.broadcast(spark.createDataFrame(rows, schema))


def number_rows(df: DataFrame, order: Sequence[Column | str], row_col: str = "row_number") -> DataFrame:
    """Add an exact 0-based position in ``order`` without a single-task sort.

    The rows are range-partitioned and sorted (an ordinary distributed sort),
    tagged with their partition and index, and checkpointed to the shared
    checkpoint folder so the numbering cannot change if tasks are retried.
    A count per partition (one small row each) gives every partition its
    offset, joined back as a broadcast table of one row per partition. Rows
    that tie in ``order`` get distinct, arbitrary positions.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    tagged = df.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_pos"), _LOCAL_BITS)
    counts = sorted(
        (r["_part"], r["n"])
        for r in tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for p, n in counts:
        offsets.append((p, running))
        running += n
    table = _partition_table(spark, offsets, "_part bigint, _offset bigint")
    local = F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (tagged.withColumn("_part", part).join(table, "_part")
            .withColumn(row_col, (F.col("_offset") + local).cast("bigint"))
            .drop("_pos", "_part", "_offset"))


def smallest_key_cutoff(df: DataFrame, key: str, n: int):
    """The n-th smallest value of ``key``, or None when there are at most n rows.

    The keys are counted first; only when the cap binds is the key column
    sorted and numbered (see number_rows), so the cap never funnels rows
    through a single task and costs one count when it does not bind.
    """
    keys = df.select(key)
    if keys.count() <= n:
        return None
    numbered = number_rows(keys, [F.col(key).asc()])
    hit = numbered.where(F.col("row_number") == n - 1).select(key).first()
    return None if hit is None else hit[key]


def first_rows(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest ``key``; rows that tie at the cut are copies of each other.

    Only the key column is sorted, so wide rows never move.
    """
    cutoff = smallest_key_cutoff(df, key, n)
    if cutoff is None:
        return df
    below = df.where(F.col(key) < F.lit(cutoff))
    return below.unionByName(df.where(F.col(key) == F.lit(cutoff)).limit(n - below.count()))


def running_max_before(df: DataFrame, order_col: str, value_col: str,
                       out_col: str = "prior_max") -> DataFrame:
    """Add the greatest ``value_col`` among rows with a smaller ``order_col``.

    Rows are range-partitioned on ``order_col`` and checkpointed; the maximum
    of each partition (one small row each) gives every partition the maximum
    of all partitions before it, and a window within the partition adds the
    rows before each row. ``order_col`` values must be distinct. The first row
    gets null.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    value_type = df.schema[value_col].dataType.simpleString()
    tagged = (df.repartitionByRange(order_col)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    maxima = sorted((r["_part"], r["m"]) for r in
                    tagged.groupBy("_part").agg(F.max(value_col).alias("m")).collect())
    before, running = [], None
    for p, m in maxima:
        before.append((p, running))
        if m is not None:
            running = m if running is None else max(running, m)
    table = _partition_table(spark, before, f"_part int, _carried {value_type}")
    w = (Window.partitionBy("_part").orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, -1))
    return (tagged.join(table, "_part", "left")
            .withColumn(out_col, F.greatest(F.col("_carried"), F.max(value_col).over(w)))
            .drop("_part", "_carried"))
