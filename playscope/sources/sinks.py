"""Writers for delimited text outputs and keyed tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F


def written(rows: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Write ``rows`` and return how many there were, counted on the way, so that no plan runs again for it.

    ``write`` mustn't range-partition the rows, which reads them twice.
    """
    seen = Observation()
    write(rows.observe(seen, F.count(F.lit(1)).alias("rows")))
    return seen.get["rows"]


def text_line(cols: Sequence[str], sep: str = "\t"):
    """One line of ``cols`` joined by ``sep``; nulls become empty fields."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def write_text_lines(df: DataFrame, cols: Sequence[str], path: str, sep: str = "\t") -> None:
    """Headerless lines, one per row; fails if ``path`` exists, like any new output."""
    df.select(text_line(cols, sep).alias("value")).write.text(path)


def write_csv(df: DataFrame, path: str, sample: bool = False) -> str:
    """CSV with a header, replacing earlier output; a sample run writes to ``<path>_sample``."""
    target = path.rstrip("/") + ("_sample" if sample else "")
    df.write.mode("overwrite").csv(target, header=True)
    return target


def write_keyed_table(df: DataFrame, path: str, key: str, order: Sequence = ()) -> None:
    """Replace the table at ``path`` with one row per ``key``.

    When a key repeats, the row first in ``order`` wins (a per-key top-1,
    limited map-side before the shuffle).
    """
    if order:
        w = Window.partitionBy(key).orderBy(*order)
        df = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
    df.write.mode("overwrite").parquet(path)
