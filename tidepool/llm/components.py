"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``); the root is the least node.

    Each round hangs the larger neighbours of every node, then the smaller
    ones, under the least neighbour, until the links no longer change; a chain
    of any length folds in a logarithmic number of rounds.  Only minima are
    aggregated, so a node with very many links needs no large group.
    """
    def oriented(df, x, y):
        return df.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).filter("a > b")

    def state(df):
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
                            ).first())

    links = stored(oriented(links, "a", "b").distinct(), "links")
    now, before = state(links), None
    while now != before and now[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("b"), F.least("a", "m").alias("m"))
        large = links.join(least, "b").select("a", F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"),
                                                          F.col("m").alias("b")))).alias("e"))
        links = stored(small.select("e.a", "e.b").filter("a > b").distinct(), "links")
        now, before = state(links), now
    return links.toDF("node", "root").unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
