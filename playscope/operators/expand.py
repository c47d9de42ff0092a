"""Turning counted rows back into repeated rows without a hot task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS = 1 << 16


def expand_counts(df: DataFrame, count_col: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Repeat each row ``count_col`` times (dropping the column).

    A large count is cut into chunks of at most ``chunk_rows`` that are spread
    over tasks before they are expanded, so one heavily repeated key does not
    produce all its rows in a single task.
    """
    n = F.col(count_col)
    chunked = (df.where(n > 0)
               .withColumn("_chunk", F.explode(F.sequence(
                   F.lit(0).cast("bigint"), ((n - 1) / F.lit(chunk_rows)).cast("bigint"))))
               .withColumn("_len", F.least(F.lit(chunk_rows).cast("bigint"),
                                           n - F.col("_chunk") * F.lit(chunk_rows))))
    spread = chunked.repartition("_chunk", *[c for c in df.columns if c != count_col])
    out = spread.withColumn("_one", F.explode(F.array_repeat(F.lit(1), F.col("_len").cast("int"))))
    return out.drop(count_col, "_chunk", "_len", "_one")
