"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playscope.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by its smallest node.

    Every round hooks the larger neighbours of each node to its smallest
    neighbour, then the smaller ones likewise, which flattens the graph to
    stars in few rounds. Rounds are checkpointed, so lineage stays short and a
    lost executor costs no earlier round. Links of a node to itself or with a
    null end are ignored.
    """
    checkpoint_dir(links.sparkSession)
    stars = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(stars.select("b", "b")).distinct())
        before = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = small.union(least.select("a", "m")).distinct().checkpoint()
