"""Connected components of a link table, by joins and groupings alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislelens.llm.corpus import settle


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of each node's component, from links ``a, b``.

    Returns ``node, root`` for every linked node. Each round hangs all larger
    neighbours of a node on its smallest neighbour, and then the smaller ones,
    so that components shrink to stars in a few rounds. A node with very many
    links never meets in one task: its minimum is aggregated before the
    shuffle, and the join that follows can be split. No links give no rows.
    """
    edges = settle(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct())
    mark = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        far = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = far.where("a != b").distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        near = (edges.join(lowest, "a")
                .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                          F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
                .select("x.*"))
        edges = settle(near.where("a != b").distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark:
            break
        mark = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
