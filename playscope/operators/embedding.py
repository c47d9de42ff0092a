"""Mean word-vector embeddings of token arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playscope.operators.joins import join_group_table


def vector_dimension(vectors: DataFrame, vector_col: str = "vector") -> int:
    """The common length of all vectors; raises if any is null or lengths differ."""
    stats = vectors.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(vector_col).alias("non_null"),
        F.min(F.size(vector_col)).alias("lo"),
        F.max(F.size(vector_col)).alias("hi"),
    ).first()
    if stats["n"] == 0:
        raise ValueError("word vectors are empty")
    if stats["non_null"] != stats["n"]:
        raise ValueError(f"{stats['n'] - stats['non_null']} word vectors are null")
    if stats["lo"] != stats["hi"]:
        raise ValueError(f"word vectors differ in length: {stats['lo']} to {stats['hi']}")
    return int(stats["lo"])


def mean_embeddings(rows: DataFrame, keys: Sequence[str], tokens_col: str,
                    vectors: DataFrame, dim: int,
                    copies_as: str | None = None) -> DataFrame:
    """Element-wise mean of the vectors of each row's known tokens.

    Returns ``keys`` plus n_tokens, n_known and features (array<double>).
    Every occurrence counts; unknown tokens are ignored; no known token gives
    zeros. Tokens are exploded next to their row, looked up in the
    vocabulary (broadcast if it is small), and summed per dimension in
    one aggregate whose map side already collapses each row's tokens, so the
    shuffle carries one partial sum per row.

    With ``copies_as`` the input may hold several identical rows per key
    (exact copies); they are counted into that column and the token counts
    are per copy, so copies never have to be removed (and their text
    shuffled) beforehand.
    """
    occurrences = rows.select(*keys, F.posexplode_outer(tokens_col).alias("_at", "word"))
    vocab = vectors.select("word", F.col("vector").alias("_vec"))
    looked_up = join_group_table(occurrences, vocab, "word", how="left")
    sums = [F.sum(F.col("_vec")[i].cast("double")).alias(f"_s{i}") for i in range(dim)]
    first = F.col("_at").isNull() | (F.col("_at") == 0)
    agg = looked_up.groupBy(*keys).agg(
        F.count(F.when(first, F.lit(1))).alias("_copies"),
        F.count("word").alias("_tokens"),
        F.count("_vec").alias("_known"),
        *sums)
    mean = F.array(*[F.col(f"_s{i}") / F.col("_known") for i in range(dim)])
    zeros = F.array_repeat(F.lit(0.0), dim)
    out = agg.select(
        *keys,
        (F.col("_tokens") / F.col("_copies")).cast("int").alias("n_tokens"),
        (F.col("_known") / F.col("_copies")).cast("int").alias("n_known"),
        F.when(F.col("_known") > 0, mean).otherwise(zeros).alias("features"),
        F.col("_copies"))
    if copies_as:
        return out.withColumnRenamed("_copies", copies_as)
    return out.drop("_copies")
