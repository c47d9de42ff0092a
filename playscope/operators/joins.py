"""Joins of detail rows to small per-group tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_group_table(rows: DataFrame, groups: DataFrame, on: str | Sequence[str],
                     how: str = "inner", null_safe: bool = False) -> DataFrame:
    """Join detail ``rows`` to a per-group table.

    Adaptive execution measures the group table in bytes while the query runs:
    it broadcasts a small one and splits skewed partitions of a large one.

    With ``null_safe`` a null key matches a null key, as grouping does.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not null_safe:
        return rows.join(groups, keys, how)
    renamed = groups.select(*[F.col(k).alias(f"_g_{k}") for k in keys],
                          *[c for c in groups.columns if c not in keys])
    cond = None
    for k in keys:
        part = rows[k].eqNullSafe(renamed[f"_g_{k}"])
        cond = part if cond is None else cond & part
    return rows.join(renamed, cond, how).drop(*[f"_g_{k}" for k in keys])


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a side whose size is bounded by construction (a top-k list)."""
    return F.broadcast(df)
