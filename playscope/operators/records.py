"""Record selection: the current version of each review and its label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A review's current record has the greatest update time, then the greatest
# export position (rows with equal export position are exact copies).
CURRENT_ORDER = ("timestamp_updated", "source_row")


def latest_records(df: DataFrame, key: str = "review_id",
                   order: Sequence[str] = CURRENT_ORDER,
                   columns: Sequence[str] | None = None,
                   count_as: str | None = None) -> DataFrame:
    """One row per non-null ``key``: the row with the greatest ``order`` values.

    Runs as one aggregate of ``max(struct(order..., columns...))``, which
    combines map-side, so a key repeated many times (exact copies, edits)
    is reduced before the shuffle and never gathered into one task.
    ``columns`` limits what is carried (and read from the scan); a dotted
    name such as ``author.steamid`` carries just that field of a struct, so
    the scan reads only it. The output keeps ``df``'s column order.
    ``count_as`` adds the number of rows per key.
    """
    wanted = list(columns) if columns is not None else list(df.columns)
    nested: dict[str, list[str]] = {}
    for c in wanted:
        if "." in c:
            parent, child = c.split(".", 1)
            nested.setdefault(parent, []).append(child)
    top = [c for c in wanted if "." not in c]
    carried = [c for c in top if c != key and c not in order and c not in nested]

    def value(c):
        if c in nested and c not in top:
            return F.struct(*[F.col(f"{c}.{f}").alias(f) for f in nested[c]]).alias(c)
        return F.col(c)

    packed = F.struct(*[F.col(c) for c in order], *[value(c) for c in carried + list(nested)])
    aggs = [F.max(packed).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    keep = set(top) | set(nested) | {key, *order}
    out_cols = [F.col(key) if c == key else F.col("_latest")[c].alias(c)
                for c in df.columns if c in keep]
    if count_as:
        out_cols.append(F.col(count_as))
    return grouped.select(*out_cols)


def current_reviews(reviews: DataFrame, columns: Sequence[str] | None = None,
                    count_as: str | None = None) -> DataFrame:
    """Current record of every review: non-null review_id, latest edit wins."""
    return latest_records(reviews, "review_id", CURRENT_ORDER, columns, count_as)


def review_labels(assignments: DataFrame) -> DataFrame:
    """(review_id, cluster_id): the smallest non-null label of each review."""
    return (assignments
            .where(F.col("review_id").isNotNull() & F.col("cluster_id").isNotNull())
            .groupBy("review_id")
            .agg(F.min("cluster_id").alias("cluster_id")))

