"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.llm.spread import with_group_value
from eventlane.session import materialize


def _to_smallest(links: DataFrame, upwards: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them (the node included).

    ``upwards`` takes the neighbours above a node, else those below it.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if upwards:
        both = both.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    joined, least = with_group_value(both, "node", "other", F.min, "other", "least")
    joined, least = (d.withColumn("least", F.least("node", "least")) for d in (joined, least))
    if upwards:
        moved = joined.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("other").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each node of ``links`` (a, b): its smallest node.

    Returns ``node`` and ``component`` for every node that is not its component's smallest.
    Alternates two steps that link neighbours to the smallest node around them, until
    nothing changes; each result is written to the shared checkpoint folder. Links with a
    null end, and links of a node to itself, join nothing.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a <> b").distinct()
    links, before = materialize(links, "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        links = materialize(_to_smallest(_to_smallest(links, True), False), "links")
