"""Connected components of a table of links, by alternating star contraction.

Both kinds of step hang the neighbours of a node on the smallest node around it; the first looks at
larger neighbours, the second at smaller ones. Repeated until nothing changes, they leave each node
linked to the smallest node of its component. Every step reads and writes stored tables, so the
planner knows their sizes: small ones are broadcast, and in large ones the links of a node with very
many neighbours are split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.llm.common import stored


def _hang_on_smallest(links: DataFrame, around: DataFrame) -> DataFrame:
    """Link each ``far`` of ``around`` (near, far) to the smallest node at or next to its ``near``."""
    smallest = stored(around.groupBy("near").agg(F.least("near", F.min("far")).alias("low")), "smallest")
    return links.join(smallest, "near").select(F.col("far").alias("node"), F.col("low"))


def _links(df: DataFrame) -> DataFrame:
    """Distinct links (node, low) with ``node > low``."""
    return (df.select(F.greatest("node", "low").alias("node"), F.least("node", "low").alias("low"))
            .where("node > low").distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (node, low) but the smallest of each component."""
    links = stored(_links(links), "links")
    before, now = None, _state(links)
    while now != before and now[0]:
        down = links.select(F.col("node").alias("near"), F.col("low").alias("far"))
        up = links.select(F.col("low").alias("near"), F.col("node").alias("far"))
        links = stored(_links(_hang_on_smallest(up, up.unionByName(down))), "links")
        down = links.select(F.col("node").alias("near"), F.col("low").alias("far"))
        near = down.select("near", F.col("near").alias("far"))
        links = stored(_links(_hang_on_smallest(down.unionByName(near), down)), "links")
        before, now = now, _state(links)
    return links.select("node", F.col("low").alias("component"))
