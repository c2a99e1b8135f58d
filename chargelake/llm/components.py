"""Distributed connected components, implemented with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, greatest, least

from chargelake.sources.scratch import Materializer


def connected_components(edges_df: DataFrame, materializer: Materializer) -> DataFrame:
    """Return each non-isolated ``node``, with its smallest reachable node as ``component``.

    The two columns of ``edges_df`` may be of any orderable type. Edge direction, duplicates, self-loops and edges
    with a null endpoint are ignored. In each iteration, a node's parent is its smallest neighbour. The link to a
    parent is redirected to the grandparent, and every other link to the parents of its endpoints (as in Liu and
    Tarjan, 2019). This never adds edges, roughly halves long paths, and needs only the minimum of a node's
    neighbours rather than its full adjacency list.
    """
    links_df = materializer(_orient_edges(edges_df))
    while True:
        observation = Observation()
        # Materialize the parents before joining so Spark can split a high-degree node's skewed links across tasks.
        parents_df = materializer(
            _find_parents(links_df).observe(
                observation, count_if(col("degree") > 1).alias("n_unsettled")
            )
        )
        if not observation.get["n_unsettled"]:
            roots_df = links_df.select(col("to").alias("node"), "to").distinct()
            return links_df.unionByName(roots_df).withColumnRenamed("to", "component")
        joined_df = links_df.join(parents_df, "node").join(
            parents_df.selectExpr("node AS to", "parent AS onward"), "to", "left"
        )
        links_df = materializer(
            _orient_edges(
                joined_df.selectExpr(
                    "if(to = parent, node, parent) AS a", "coalesce(onward, to) AS b"
                )
            )
        )


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    """Orient each edge from its larger endpoint (``node``) to its smaller one (``to``) and deduplicate."""
    src, dst = (col(name) for name in edges_df.columns)
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("to")
    return edges_df.filter(src != dst).select(*endpoints).distinct()


def _find_parents(links_df: DataFrame) -> DataFrame:
    """Return the parent and degree of each node that has a smaller neighbour.

    Once all of these nodes have degree 1, every component is a star and the algorithm has converged.
    """
    endpoints_df = links_df.select(explode(array("node", "to")).alias("node"), "to")
    return (
        endpoints_df.groupBy("node")
        .agg(F.min("to").alias("parent"), count("*").alias("degree"))
        .filter("parent < node")
    )
