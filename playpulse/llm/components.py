"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.llm.scratch import keep


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: `node`, `component`.

    `links` has two columns of node numbers; direction, repetitions and self-links don't matter.
    Nodes without a link to another node are not returned. Each round ties every node's
    neighbours to the smallest of them, first the larger neighbours, then the smaller ones, until
    every component is a star around its smallest node. The number of rounds grows with the
    logarithm of the longest path, and each is a few joins over the links.
    """
    a, b = links.columns[:2]
    ties = keep(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(), "ties")
    state = None
    while True:
        both = ties.unionByName(ties.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        larger = (
            both.where("to > node").join(least, "node")
            .select(F.col("to").alias("node"), F.least("least", "node").alias("to")).distinct()
        )
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node").select(F.when(F.col("to") == F.col("least"), F.col("node")).otherwise(F.col("to")).alias("node"), F.col("least").alias("to"))
        ties = keep(smaller.distinct(), "ties")
        now = ties.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == state:
            return ties.select("node", F.col("to").alias("component"))
        state = now
