"""Deterministic splits and bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 30


def held_out(doc_id: Column) -> Column:
    """True for the quarter of ids kept out of every fit; a null id counts as the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def stratified_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label.

    Rows are picked by a hash of ``key``, so the same rows come back on every
    run. Rows without a label are skipped; labels with fewer rows keep them all.
    """
    share = F.when(F.lit(False), 0)
    for row in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect():
        share = share.when(F.col(label) == row[label], int(_SCALE * min(1.0, per_label / row["count"])))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(_SCALE)) < share.otherwise(0))
