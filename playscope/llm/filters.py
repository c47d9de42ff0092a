"""Audit how text filters interact: what each one removes, alone and after others, in every order.

Filters that are tuned one by one often remove the same documents. Every filter
keeps posting lists here: the sorted ids of the documents that fail it, for each
part of the corpus and each range of ids. What a sequence of filters removes is
a union of such lists, and what its last filter adds is the difference of two
unions. Unions are merged range by range and only their sizes are added up, so
no task holds more than one range.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playscope.llm.text import as_bytes
from playscope.session import checkpoint_dir
from playscope.sources.tables import read_table

#: Ids in one range, hence the length of the longest posting list.
RANGE = 1 << 16

#: What a document must have to pass; words are separated by space, tab, line feed, vertical tab, form feed or return.
FEWEST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = re.compile(rb"[#$%&*|]")

_TRAITS = T.StructType([T.StructField(name, T.BooleanType()) for name in "ABCD"]).add("digest", T.BinaryType())


@F.arrow_udf(_TRAITS)
def _traits(texts: pa.Array) -> pa.Array:
    """Whether each text is short (A), repetitive (B), loud (C) or holds symbols (D), and its digest."""
    out = {name: [] for name in _TRAITS.names}
    lengths = pc.fill_null(pc.utf8_length(texts), 0).to_pylist()
    for text, length in zip(as_bytes(texts).to_pylist(), lengths):
        words = text.split()  # of bytes: at exactly the six separators
        out["A"].append(len(words) < FEWEST_WORDS)
        out["B"].append(100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words))
        out["C"].append(100 * (len(text) - len(text.translate(None, _CAPITALS))) > MOST_CAPITALS_PERCENT * length)
        out["D"].append(_SYMBOLS.search(text) is not None)
        out["digest"].append(hashlib.sha256(text).digest())
    return pa.StructArray.from_arrays([pa.array(out[name], pa.binary() if name == "digest" else pa.bool_())
                                       for name in _TRAITS.names], _TRAITS.names)


def failed_filters(docs: DataFrame) -> DataFrame:
    """One row ``doc_id, part, A, B, C, D, E`` for each of ``docs``, true where the filter removes it.

    A: fewer than 200 words. B: under half of the words are distinct. C: over 3%
    of the characters are capitals A to Z. D: one of ``#$%&*|`` occurs. E: a row
    with a smaller id has the same text. Null texts are empty, and null ids come
    after all others. ``part`` is the language, null as the empty string.
    """
    checkpoint_dir(docs.sparkSession)
    rows = (docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), _traits("text").alias("traits"))
            .select("doc_id", "part", "traits.*", F.spark_partition_id().alias("task")).checkpoint())
    first = (rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    # Answers go back once for every task that read a text, so that its many copies don't meet in one.
    answers = rows.select("task", "digest").distinct().join(first, "digest")
    later = F.col("first").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("first")))
    return rows.join(answers, ["task", "digest"], "left").select("doc_id", "part", *"ABCD", later.alias("E"))


def gallop(ids: Sequence[int], target: int, start: int) -> int:
    """The first position from ``start`` on whose id isn't below ``target``, in steps that double."""
    step = 1
    while start + step < len(ids) and ids[start + step] < target:
        start += step
        step *= 2
    return bisect_left(ids, target, start, min(start + step, len(ids)))


def union(lists: Sequence[list[int]]) -> list[int]:
    """The sorted ids that stand in any of the sorted ``lists``.

    The list with the smallest id is copied up to where the next list begins,
    so a stretch that only one list covers costs a few comparisons.
    """
    heads = [(ids[0], k, 0) for k, ids in enumerate(lists) if ids]
    heapify(heads)
    merged: list[int] = []
    while heads:
        _, k, at = heappop(heads)
        ids = lists[k]
        stop = gallop(ids, heads[0][0], at) if heads else len(ids)
        if stop > at:
            merged += ids[at:stop]
        else:
            stop += 1  # the next list has this id too
        if stop < len(ids):
            heappush(heads, (ids[stop], k, stop))
    return merged


def union_sizes(rows: DataFrame, filters: Sequence[str], classes: Sequence[str] = ()) -> DataFrame:
    """How many documents fail at least one filter of each subset, for every part.

    ``rows`` has ``part`` (null: empty) and a boolean column for each filter and
    class (null: false). Returns ``part, failing, total, documents`` and a column for each
    class: ``failing`` joins the subset's filter names in their order, ``total``
    counts the part's rows, ``documents`` those that fail, and a class column
    those of them in the class. There are two to the power of ``len(filters)``
    subsets, so this suits a handful of filters.
    """
    checkpoint_dir(rows.sparkSession)
    subsets = [names for n in range(len(filters) + 1) for names in combinations(filters, n)]
    counted = ["total", "documents", *classes]
    flags = [F.coalesce(F.col(name), F.lit(False)).alias(name) for name in [*filters, *classes]]
    numbered = rows.select(F.coalesce("part", F.lit("")).alias("part"),
                           F.monotonically_increasing_id().alias("id"), *flags).checkpoint()

    def count(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        ids = group["id"].to_numpy()
        flag = {name: group[name].to_numpy() for name in [*filters, *classes]}
        sizes = {"total": [len(ids)] * len(subsets)}
        for counts, members in [("documents", np.ones(len(ids), bool)), *[(name, flag[name]) for name in classes]]:
            postings = {name: ids[flag[name] & members].tolist() for name in filters}
            sizes[counts] = [len(union([postings[name] for name in names])) for names in subsets]
        return pa.table({"part": pa.array([key[0].as_py()] * len(subsets), pa.string()),
                         "failing": ["".join(names) for names in subsets],
                         **{name: pa.array(sizes[name], pa.int64()) for name in counted}})

    schema = "part string, failing string, " + ", ".join(f"`{name}` long" for name in counted)
    ranges = numbered.withColumn("range", F.floor(F.col("id") / RANGE))
    return (ranges.groupBy("part", "range").applyInArrow(count, schema)
            .groupBy("part", "failing").agg(*[F.sum(name).alias(name) for name in counted])
            .checkpoint())  # few rows, which reports read more than once


def audit_orders(sizes: DataFrame, filters: Sequence[str], classes: Sequence[str] = ()) -> DataFrame:
    """What every filter removes at its step of every order, from the ``union_sizes`` of the same filters.

    Returns one row per part, ``filter_order`` and ``step`` (from 1): ``kept``
    after the step, ``removed`` by it, ``redundant`` (failing the filter, but
    removed earlier), ``unique_fails`` (failing no other filter), a column
    ``<class>_lost`` for each class, and ``shapley``, the filter's removals
    summed over all orders.
    """
    def named(names: Sequence[str]) -> str:
        return "".join(name for name in filters if name in names)

    steps = [("".join(order), k + 1, name, named(order[:k]), named(order[:k + 1]), named(set(filters) - {name}))
             for order in permutations(filters) for k, name in enumerate(order)]
    orders = sizes.sparkSession.createDataFrame(
        steps, "filter_order string, step int, filter string, before string, failing string, others string")
    counts = F.struct("documents", *classes)
    subsets = (sizes.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("failing", counts))).alias("size")))
    rows = sizes.join(F.broadcast(orders), "failing").join(subsets, "part")
    every = F.col("size")[named(filters)]["documents"]
    removed = F.col("documents") - F.col("size")[F.col("before")]["documents"]
    lost = [(F.col(name) - F.col("size")[F.col("before")][name]).alias(f"{name}_lost") for name in classes]
    return (rows.select("part", "filter_order", "step", (F.col("total") - F.col("documents")).alias("kept"),
                        removed.alias("removed"),
                        (F.col("size")[F.col("filter")]["documents"] - removed).alias("redundant"),
                        (every - F.col("size")[F.col("others")]["documents"]).alias("unique_fails"), *lost, "filter")
            .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five filters over all documents, with the good and toxic ones that each step loses."""
    labels = (read_table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("labelled"))
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    failed = failed_filters(read_table(spark, data_dir, "documents"))
    rows = failed.join(labels, failed["doc_id"] == labels["labelled"], "left")
    return audit_orders(union_sizes(rows, "ABCDE", ["good", "toxic"]), "ABCDE", ["good", "toxic"])
