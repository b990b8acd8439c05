"""Subtree totals over a parent-child table of any depth, using pointer doubling.

After iteration k, each node holds the total of its descendants fewer than 2**k levels down and points to its ancestor
exactly 2**k levels up. The state has one row per node, so the transitive closure is never materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import column, quoted
from tierhouse.operators.joins import lookup
from tierhouse.scratch import MaterializedResult, save


def subtree_totals(
    nodes: DataFrame, key: str, parent_key: str, measures: Sequence[str]
) -> DataFrame:
    """For each `key`, sum the non-null `measures` over the node and all its descendants via `parent_key`.

    A node with a null or unknown parent is a root. Each node is counted once per subtree, even if there is a cycle.
    """
    initial_state = nodes.select(
        column(key).alias("_node"),
        F.nullif(column(parent_key), column(key)).alias("_above"),
        column(key).alias("_least"),
        *map(quoted, measures),
    )
    state = _checkpoint_state(initial_state)
    jump_distance = 1
    while state.measured["climbing"]:
        previous = state
        state = _checkpoint_state(_pointer_doubling_step(state.rows, measures))
        jump_distance = jump_distance * 2
        previous.discard()
        only_cycles_left = state.measured["climbing"] == previous.measured["climbing"]
        if only_cycles_left and jump_distance >= state.measured["climbing"]:
            totals = _resolve_cycle_totals(initial_state, state.rows, measures)
            break
    else:
        totals = state.rows
    return totals.select(F.col("_node").alias(key), *map(quoted, measures))


def _checkpoint_state(state: DataFrame) -> MaterializedResult:
    return save(state, {"climbing": F.count("_above")})


def _pointer_doubling_step(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Run one iteration. `_least` tracks the minimum node id visited, which eventually identifies the cycle, if any."""
    ancestors = state.selectExpr(
        "_node AS _above", "_above AS _next", "_least AS _next_least"
    )
    advanced_state = lookup(state, ancestors, ["_above"]).selectExpr(
        "_node",
        "_next AS _above",
        "least(_least, _next_least) AS _least",
        *map(quoted, measures),
    )
    contributions = state.where("_above IS NOT NULL").selectExpr(
        "_above AS _node", *map(quoted, measures)
    )
    return (
        advanced_state.unionByName(contributions, allowMissingColumns=True)
        .groupBy("_node")
        .agg(
            F.max("_above").alias("_above"),
            F.max("_least").alias("_least"),
            *_sums(measures),
        )
        .where("_least IS NOT NULL")
    )


def _resolve_cycle_totals(
    initial_state: DataFrame, state: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Replace the overcounted sums of each node in a cycle with the total over all nodes that reach that cycle."""
    cycle_ids = state.selectExpr("_node AS _above", "_least AS _cycle")
    nodes_reaching_cycle = lookup(
        state.select("_node", "_above"), cycle_ids, ["_above"], "inner"
    )
    node_measures = initial_state.select("_node", *map(quoted, measures))
    totals = (
        lookup(nodes_reaching_cycle, node_measures, ["_node"])
        .groupBy("_cycle")
        .agg(*_sums(measures))
    )
    cycle_nodes = lookup(
        nodes_reaching_cycle.selectExpr("_above AS _node", "_cycle").distinct(),
        totals,
        ["_cycle"],
    ).drop("_cycle")
    return (
        lookup(state, cycle_nodes, ["_node"], "left_anti")
        .select(*map(quoted, cycle_nodes.columns))
        .union(cycle_nodes)
    )


def _sums(measures: Sequence[str]) -> list[Column]:
    return [F.sum(quoted(name)).alias(name) for name in measures]
