"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of the links (two columns a and b) with the smallest node it is connected to.

    Returns node and component, one row for each node that has a link to
    another one.  Links are rewired in rounds: each node hands its larger
    neighbours, then its smaller ones, to the smallest it knows, until every
    component is a star around its smallest node.  The number of rounds grows
    with the logarithm of the component size.  A node with very many links is
    reduced by a partial minimum before the shuffle, and joins may split it.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node > low").distinct()
    links, before = written(links, "links"), None
    while (state := _state(links)) != before and state[0]:
        before = state
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        links = _rewired(both, both.where("low > node"), keep_centre=False)
        links = written(_rewired(links, links, keep_centre=True), "links")
    return links.withColumnRenamed("low", "component")


def _rewired(neighbours: DataFrame, moved: DataFrame, keep_centre: bool) -> DataFrame:
    """Link the moved neighbours of each node (and with keep_centre the node itself) to the smallest neighbour."""
    lowest = neighbours.groupBy("node").agg(F.min("low").alias("lowest"))
    found = moved.join(lowest, "node").select(F.col("low").alias("node"), F.least("lowest", "node").alias("low"))
    if keep_centre:
        found = found.unionByName(lowest.withColumnRenamed("lowest", "low"))
    return found.where("node > low").distinct()


def _state(links: DataFrame) -> tuple:
    """The number of links and a sum over them that changes when a link does."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())
