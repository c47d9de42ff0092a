"""Nearest neighbours of many vectors by cosine, without comparing all pairs.

Some of the vectors serve as landmarks, and every vector belongs to the cell of
its nearest one. A vector is compared with those in the cells around it. How many
cells that takes is measured on a sample whose true neighbours are searched
among all vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playscope.operators.ranking import top_n_per_group
from playscope.session import scratch_path

#: Share of the sample's true neighbours that must lie in the cells searched.
RECALL = 0.97
SAMPLE = 256
#: Vectors of a cell that one task compares at a time; larger cells are split.
BLOCK = 1 << 14
#: Cosines held in memory at once.
_PRODUCTS = 1 << 22


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float64)


def closest(queries: np.ndarray, targets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For every query the positions of its ``n`` closest targets, best first, and their cosines."""
    n = min(n, len(targets))
    rows = max(1, _PRODUCTS // len(targets))
    places, cosines = [], []
    for start in range(0, len(queries), rows):
        products = queries[start:start + rows] @ targets.T
        best = np.argpartition(-products, n - 1, axis=1)[:, :n]
        best = np.take_along_axis(best, np.argsort(-np.take_along_axis(products, best, 1), axis=1), 1)
        places.append(best)
        cosines.append(np.take_along_axis(products, best, 1))
    return np.concatenate(places), np.concatenate(cosines)


def _drawn(vectors: DataFrame, n: int, seed: int) -> pd.DataFrame:
    """``n`` vectors chosen by a hash of their id."""
    return vectors.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(n).toPandas()


def cells_to_search(vectors: DataFrame, landmarks: np.ndarray, n: int) -> int:
    """How many cells around a vector hold ``RECALL`` of the ``n`` nearest neighbours, by a sample.

    Never under ``n + 1``: as every cell holds its landmark, so many cells have ``n`` neighbours for sure.
    """
    sample = _drawn(vectors, SAMPLE, 1)
    queries, own = _matrix(sample["vector"]), sample["id"].to_numpy()

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                places, cosines = closest(queries, _matrix(batch["vector"]), n + 1)
                found = batch.iloc[places.ravel()]
                query = np.repeat(np.arange(len(queries)), places.shape[1])
                out = pd.DataFrame({"query": query, "cosine": cosines.ravel(), "vector": found["vector"].to_numpy()})
                yield out[found["id"].to_numpy() != own[query]]

    found = vectors.mapInPandas(candidates, "query int, cosine double, vector array<double>")
    true = top_n_per_group(found, "query", [F.col("cosine").desc()], n).toPandas()
    if true.empty:
        return n + 1
    cells, _ = closest(_matrix(true["vector"]), landmarks, 1)
    to_landmarks = queries @ landmarks.T
    query = true["query"].to_numpy()
    nearer = (to_landmarks[query] > to_landmarks[query, cells[:, 0]][:, None]).sum(axis=1)
    return max(n + 1, int(np.quantile(nearer, RECALL, method="higher")) + 1)


def nearest_neighbours(vectors: DataFrame, n: int) -> DataFrame:
    """``id, other_id, cosine``: about the ``n`` nearest others of every vector, always ``n`` if there are so many.

    ``vectors`` has rows ``id, vector`` with distinct vectors of length 1, and is
    read several times. Cosines are exact. There are as many landmarks as the
    square root of the number of vectors.
    """
    spark = vectors.sparkSession
    schema = "id long, other_id long, cosine double"
    total = vectors.count()
    if total < 2:
        return spark.createDataFrame([], schema)
    landmarks = _matrix(_drawn(vectors, math.ceil(math.sqrt(total)), 0)["vector"])
    around = min(len(landmarks), cells_to_search(vectors, landmarks, n))
    shared = spark.sparkContext.broadcast(landmarks)

    @F.pandas_udf("array<int>")
    def cells(column: pd.Series) -> pd.Series:
        return pd.Series(list(closest(_matrix(column), shared.value, around)[0])) if len(column) else column

    path = scratch_path(spark, "placed-vectors")
    vectors.select("id", "vector", cells("vector").alias("cells")).write.parquet(path)

    # A cell's members and searchers are dealt into blocks, and every two blocks meet in a group of their own.
    members = spark.read.parquet(path).select(F.col("cells")[0].alias("cell"), "id", "vector")
    searchers = spark.read.parquet(path).select(F.explode("cells").alias("cell"), "id", "vector")

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))

    sizes = blocks(members, "member_blocks").join(blocks(searchers, "searcher_blocks"), "cell")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return (rows.join(sizes, "cell")
                .withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)))
                .select("cell", "member", "searcher", "id", "vector"))

    def compare(found: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if found.empty or known.empty:
            return pd.DataFrame({"id": [], "other_id": [], "cosine": []})
        places, cosines = closest(_matrix(found["vector"]), _matrix(known["vector"]), n + 1)
        pairs = pd.DataFrame({"id": np.repeat(found["id"].to_numpy(), places.shape[1]),
                              "other_id": known["id"].to_numpy()[places.ravel()], "cosine": cosines.ravel()})
        return pairs[pairs["id"] != pairs["other_id"]]

    keys = ["cell", "member", "searcher"]
    pairs = (dealt(searchers, "searcher", "member").groupBy(*keys)
             .cogroup(dealt(members, "member", "searcher").groupBy(*keys)).applyInPandas(compare, schema))
    return top_n_per_group(pairs, "id", [F.col("cosine").desc(), F.col("other_id")], n).drop("rank")
