"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickhaven.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component (the smallest id reachable) of every node with a link.

    ``links`` has the columns a and b, of one type that can be ordered.  Each round hangs the larger neighbours of a node
    below its least one, then a node and its smaller neighbours below the least of them; paths
    shorten fast, and the rounds end when only stars are left.  Each round is a written table,
    so a lost executor costs one round.
    """
    pairs = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    while True:
        both = pairs.unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).select(
            F.col("high").alias("node"), F.least("high", "least").alias("least"))
        hung = (both.join(least, both.high == least.node).where("low > high")
                .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())
        lowest = hung.groupBy("high").agg(F.min("low").alias("least"))
        after = materialize(
            hung.join(lowest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(lowest.select("high", F.col("least").alias("low"))).distinct())
        # Nothing but stars is left once no node is both above and below another.
        if after.join(after.select(F.col("high").alias("low")).distinct(), "low", "left_semi").isEmpty() and \
                after.groupBy("high").count().where("count > 1").isEmpty():
            return after.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                after.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        pairs = after
