"""Connected components using alternating large-star and small-star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows,
and in practice a path of any length converges in a logarithmic number of iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import column
from tierhouse.operators.joins import lookup
from tierhouse.scratch import save


def with_connected_components(
    df: DataFrame, id_column: str, match_keys: Sequence[Column]
) -> DataFrame:
    """Add `group_id`, the minimum id in each row's connected component, and `group_size`.

    `id_column` must be unique. Two rows are connected if they share a non-null value for any of the string
    expressions in `match_keys`. Rows that share a value are linked to the one with the minimum id rather than
    pairwise, so the edge count for a frequent value is linear instead of quadratic.
    """
    node_values = df.select(
        column(id_column).alias("node"),
        F.posexplode(F.array(*match_keys)).alias("kind", "value"),
    )
    node_values = node_values.where("value IS NOT NULL")
    value_stats = node_values.groupBy("kind", "value").agg(
        F.min("node").alias("low"), F.count("*").alias("holders")
    )
    edges = lookup(
        node_values, value_stats.where("holders > 1"), ["kind", "value"], "inner"
    ).selectExpr("node AS high", "low")

    members = connected_components(edges).select(
        F.col("high").alias(id_column), F.col("low").alias("group_id")
    )
    sizes = members.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    labelled = lookup(df, members, [id_column]).withColumn(
        "group_id", F.coalesce("group_id", column(id_column))
    )
    return lookup(labelled, sizes, ["group_id"]).fillna({"group_size": 1})


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (high, low) with high >= low, return an edge from each non-root node to its component's minimum."""
    current = save(edges.where("high > low").distinct())
    while not _is_star_forest(current.rows):
        previous = current
        current = save(_small_star(_large_star(current.rows)))
        previous.discard()
    return current.rows


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(1) > 1 AS unsettled")
    )
    return degrees.where("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return lookup(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (
        lookup(edges, min_neighbours, ["high"])
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )
