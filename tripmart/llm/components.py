"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.storage import stored


def _hang_on_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Replace each node's links by links to the smallest node among it and its neighbours.

    ``both_ways`` moves the larger neighbours of each node, otherwise the smaller ones and
    the node itself.
    """
    around = links
    if both_ways:
        around = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = around.groupBy("high").agg(F.min("low").alias("least"))
    smallest = smallest.withColumn("least", F.least("least", "high"))
    joined = around.join(smallest, "high")
    if both_ways:
        moved = joined.filter("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            smallest.select("high", F.col("least").alias("low"))
        )
    return moved.filter("high > low").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``id, component`` for every node with a link to another; the component is its smallest id.

    Links are hung on ever smaller nodes until each component is a star around its smallest
    one. A node with very many links is a group to be aggregated and a skewed join, both
    of which Spark splits; no component is ever gathered in one place. Links from or to null
    are ignored.
    """
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = stored(links.filter("high > low").distinct(), "links")
    mark = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
    before, now = None, links.agg(mark).first()[0]
    while now != before and now[0]:
        links = stored(_hang_on_smallest(_hang_on_smallest(links, True), False), "links")
        before, now = now, links.agg(mark).first()[0]
    return links.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    )
