"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of steps grows with the logarithm of a component's size rather than with its diameter, and no
step increases the edge count. A node's neighbours are aggregated, never collected into a list.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from trackmart.operators.joins import skew_join
from trackmart.sources.scratch import materialize


def star_edges(
    memberships: DataFrame, group_keys: Sequence[str], node_column: str
) -> DataFrame:
    """Build edges from each group member to the group's smallest, giving the same connectivity as all pairs."""
    group_bounds = memberships.groupBy(*group_keys).agg(
        F.min(node_column).alias("low"), F.max(node_column).alias("largest")
    )
    multi_node_groups = group_bounds.filter("low < largest")
    return (
        skew_join(memberships, multi_node_groups, group_keys)
        .selectExpr(f"{node_column} AS high", "low")
        .filter("high > low")
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component` (the smallest node connected to it) and `component_size`.

    `nodes` must be a single column of distinct values. `edges` must have the columns `high` and `low`,
    with `high` > `low`.
    """
    labelled = (
        nodes.toDF("node")
        .join(component_stars(edges), expr("node = high"), "left")
        .selectExpr("node", "coalesce(low, node) AS component")
    )
    sizes = labelled.groupBy("component").agg(count("*").alias("component_size"))
    return skew_join(labelled, sizes, ["component"])


def component_stars(edges: DataFrame) -> DataFrame:
    """Return one edge from each non-root node (`high`) to its root (`low`), the smallest node in its component."""
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), replacing=edges)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its `low` node, if that neighbour is smaller than `low`."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    joined = skew_join(edges, min_neighbours, ["low"], "left")
    return joined.selectExpr("high", "coalesce(smallest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = skew_join(edges, min_neighbours, ["high"])
    return joined.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("sum(points) > 0 AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )
