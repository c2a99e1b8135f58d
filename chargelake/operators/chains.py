"""Resolve parent chains of any length to their roots by pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from chargelake.sources.scratch import materialize


def resolve_chain_roots(
    links: DataFrame, scope_col: str, node_col: str, parent_col: str
) -> DataFrame:
    """Find the root of each node's chain: a node with a null ``parent_col`` or with no row of its own.

    ``links`` has one row per ``scope_col`` and ``node_col``, and links never cross scopes. Returns those two
    columns with ``origin`` (the root) and ``hops``, both null for a chain that leads into a cycle.

    Each iteration replaces a node's pointer with its target's pointer, doubling the distance covered, so a
    chain of n links takes about log2(n) joins. If any unresolved node has a root, the one closest to it
    resolves in the next iteration; an iteration without progress therefore leaves only cyclic chains.
    """
    has_parent = col(parent_col).isNotNull()
    pointers = links.select(
        scope_col,
        node_col,
        coalesce(parent_col, node_col).alias("origin"),
        has_parent.cast("long").alias("hops"),
        has_parent.alias("is_open"),
    )
    n_unresolved = None
    while True:
        observation = Observation()
        pointers = materialize(
            pointers.observe(observation, count_if("is_open").alias("n_open")), "chains"
        )
        n_unresolved, previous_n_unresolved = observation.get["n_open"], n_unresolved
        if n_unresolved in (0, previous_n_unresolved):
            break
        pointers = _jump_pointers(pointers, scope_col, node_col)
    is_resolved = ~col("is_open")
    return pointers.select(
        scope_col,
        node_col,
        *(when(is_resolved, col(name)).alias(name) for name in ("origin", "hops")),
    )


def _jump_pointers(pointers: DataFrame, scope_col: str, node_col: str) -> DataFrame:
    next_pointers = pointers.toDF(
        scope_col, "origin", "onward_origin", "onward_hops", "onward_is_open"
    )
    advanced = (
        pointers.filter("is_open")
        .join(next_pointers, [scope_col, "origin"], "left")
        .select(
            scope_col,
            node_col,
            coalesce("onward_origin", "origin").alias("origin"),
            (col("hops") + coalesce("onward_hops", lit(0))).alias("hops"),
            coalesce("onward_is_open", lit(False)).alias("is_open"),
        )
    )
    return pointers.filter(~col("is_open")).unionByName(advanced)
