"""Mix sources to target weights by Poisson replication.

A source's documents are repeated at a mean rate that brings the source to its
target share. How often one document appears is drawn from a Poisson
distribution of that mean by inverting it at a hash of the document, so every
run gives the same mix, and no row has to know of another.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playscope.llm.text import free_name
from playscope.session import checkpoint_dir
from playscope.sources.tables import read_table

#: Without stated weights, a source weighs its characters to this power: small sources gain, large ones lose.
TEMPERATURE = 0.5
SEED = 17
#: Larger means are drawn as a sum of several draws with means up to this, which is the same distribution with short series.
LONGEST_SERIES = 64
#: With at most this many sources (about 1 kB each) their rates are sent to every task; more are joined by shuffle.
BROADCAST_SOURCES = 20_000


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None,
                     temperature: float = TEMPERATURE) -> DataFrame:
    """``source, rate, draws, series``: mean repeats of a source's documents, and how they are drawn.

    With ``weights`` (any scale) a source that isn't named gets none; otherwise
    all sources are weighed by size. The mix has as many characters as ``docs``
    on average. A document's repeats are the sum of ``draws`` draws; ``series[k]``
    is the chance of at most k in one of them.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length("text")).cast("double").alias("chars"))
    if weights is None:
        weight: Column = F.pow("chars", F.lit(temperature))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source") == name, float(value)).otherwise(weight)
    sizes = sizes.withColumn("weight", F.when(F.col("chars") > 0, weight).otherwise(0.0))
    totals = sizes.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weight"))
    rate = F.col("weight") / F.col("all_weight") * F.col("all_chars") / F.col("chars")
    rates = (sizes.join(F.broadcast(totals))  # one row
             .select("source", F.coalesce(F.when(F.col("chars") > 0, rate), F.lit(1.0)).alias("rate")))
    rates = rates.withColumn("draws", F.greatest(F.ceil(F.col("rate") / LONGEST_SERIES), F.lit(1)).cast("int"))
    drawn = F.col("rate") / F.col("draws")
    steps = F.sequence(F.lit(1), F.ceil(drawn + 12 * F.sqrt(drawn) + 12).cast("int"))
    start = F.struct(F.exp(-drawn).alias("p"), F.array(F.exp(-drawn)).alias("sums"))

    def step(so_far: Column, k: Column) -> Column:
        p = so_far["p"] * drawn / k
        return F.struct(p.alias("p"), F.concat(so_far["sums"], F.array(F.element_at(so_far["sums"], -1) + p)).alias("sums"))

    return rates.withColumn("series", F.aggregate(steps, start, step, lambda end: end["sums"]))


def _uniform(*key: Column | str) -> Column:
    """A number in [0, 1) that only depends on the key."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None,
                temperature: float = TEMPERATURE, seed: int = SEED) -> DataFrame:
    """``docs`` mixed to the weights and shuffled: every column, and ``copy`` numbered from 0 (``copy_`` if there is one).

    A null source is a source of its own. Documents of sources without
    any text are drawn with a mean of one. Repeated rows are drawn alike.
    """
    checkpoint_dir(docs.sparkSession)
    rates = repetition_rates(docs, weights, temperature).select(
        F.col("source").alias("_source"), F.col("draws").alias("_draws"), F.col("series").alias("_series")).checkpoint()
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    text_hash, copy = F.xxhash64("text"), free_name("copy", docs)
    chances = F.transform(F.sequence(F.lit(0), F.col("_draws") - 1), lambda k: _uniform(F.lit(seed) + 1000 * k, "doc_id", text_hash))
    drawn = F.aggregate(chances, F.lit(0), lambda n, chance: n + F.size(F.filter("_series", lambda reached: reached <= chance)))
    named = docs.join(rates, docs["source"].eqNullSafe(rates["_source"]))
    copies = (named.withColumn("_copies", drawn).where("_copies > 0")
              .select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias(copy)))
    # Random partitions in random order are a shuffle of the whole, without the extra pass of a global sort.
    order = F.xxhash64(F.lit(seed + 2), "doc_id", copy)
    return (copies.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order").drop("_order"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents mixed so that every source weighs the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))
