"""Connected components of an undirected graph whose nodes are whole numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from orderlens.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Each node that can reach a smaller one, with the smallest: ``node``, ``component``.

    ``links`` has two columns of node ids. Direction, repeats and links of a node to
    itself don't matter. The smallest node of each component is not returned itself.

    Every link points from its larger to its smaller end. Two steps alternate until
    nothing changes: ends that share a larger node are tied to the smallest of them,
    then every link moves on to the smallest node its lower end points to. All links
    end up as stars around the component's smallest node, in a number of rounds that
    grows with the logarithm of the longest path. Both sides of each join are saved
    tables, so adaptive execution can split the links of a node with very many.
    """
    a, b = (F.col(name) for name in links.columns)
    graph = saved(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct(),
                  "components")
    seen = None
    while (state := _state(graph)) != seen:
        seen = state
        lowest = _lowest(graph)
        tied = graph.join(lowest, "node").where(F.col("component") != F.col("lowest")).select(
            F.col("component").alias("node"), F.col("lowest").alias("component"))
        graph = saved(tied.union(lowest).distinct(), "components")
        lowest = _lowest(graph).withColumnRenamed("node", "component")
        graph = saved(graph.join(lowest, "component", "left")
                      .select("node", F.coalesce("lowest", "component").alias("component")).distinct(), "components")
    return graph


def _lowest(graph: DataFrame) -> DataFrame:
    return saved(graph.groupBy("node").agg(F.min("component").alias("lowest")), "components")


def _state(graph: DataFrame) -> tuple:
    """Changes whenever a link changes."""
    mixed = F.xxhash64("node", "component")
    return tuple(graph.agg(F.count("*"), F.bit_xor(mixed), F.sum(mixed.cast("decimal(38,0)"))).first())
