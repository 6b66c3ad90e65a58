"""Exact triangle counts per artist, without pairing a supernode's neighbours or an ensemble's members.

Triangles are classified by their number of external edges (edges outside any ensemble). Those with three are
enumerated; the others are counted from section sizes. Each case yields rows of `artist` and `amount`, the
artist's number of closed walks of length three. Every triangle contributes two such walks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackmart.graph.network import (
    CollaborationGraph,
    EnsembleSections,
    degrees,
    with_degrees,
)
from trackmart.operators.joins import skew_join
from trackmart.operators.pairs import tiled_join
from trackmart.operators.rows import union_all
from trackmart.sources.scratch import materialize


def triangles(graph: CollaborationGraph) -> DataFrame:
    """Compute each artist's collaborator count, triangle count and local clustering coefficient."""
    if graph.has_ensembles:
        sections = graph.sections
        closed_walks = union_all(
            [
                _count_edge_triangles(sections.outside_links),
                _count_mixed_triangles(sections),
                _count_ensemble_triangles(sections),
            ]
        )
    else:
        closed_walks = _count_edge_triangles(graph.links)
    triangle_counts = closed_walks.groupBy("artist").agg(expr("sum(amount) DIV 2"))
    clustering_expr = (
        "coalesce(try_divide(2 * triangles, collaborators * (collaborators - 1)), 0)"
    )
    return (
        graph.artists.join(
            graph.degrees().toDF("artist_name", "collaborators"), "artist_name", "left"
        )
        .join(triangle_counts.toDF("artist_name", "triangles"), "artist_name", "left")
        .fillna(0)
        .withColumn("clustering", expr(clustering_expr))
    )


def _count_edge_triangles(edges: DataFrame) -> DataFrame:
    """Enumerate each triangle once, from its lowest-degree node, by pairing only higher-degree neighbours.

    No node has more than sqrt(2 * edge count) such neighbours.
    """
    oriented_edges = materialize(
        with_degrees(edges, degrees(edges))
        .filter(
            "degree < partner_degree OR (degree = partner_degree AND artist < partner)"
        )
        .selectExpr("artist AS corner", "partner")
    )
    wedges = tiled_join(
        oriented_edges.toDF("corner", "artist"), oriented_edges, ["corner"]
    )
    is_ordered = "artist < partner"
    closed_wedges = skew_join(
        wedges.filter(is_ordered),
        edges.filter(is_ordered),
        ["artist", "partner"],
        "left_semi",
    )
    return closed_wedges.selectExpr(
        "explode(array(corner, artist, partner)) AS artist", "2L AS amount"
    )


def _count_mixed_triangles(sections: EnsembleSections) -> DataFrame:
    """Count triangles with both edge types, from each artist's external neighbours adjacent to a section.

    If the artist is also adjacent to that section, each such neighbour forms a triangle with one external edge
    per section member. If a neighbour is in that section, each further one forms a triangle with two external edges.
    """
    neighbor_counts = materialize(sections.reach())
    one_external = skew_join(neighbor_counts, sections.meetings, ["section", "other"])
    two_external = skew_join(
        sections.outside_links, neighbor_counts.drop("section"), ["artist", "other"]
    )
    return union_all(
        [
            one_external.selectExpr("artist", "2 * reach * size AS amount"),
            sections.per_member(
                one_external.selectExpr("other AS section", "reach AS amount")
            ),
            two_external.selectExpr(
                "stack(2, artist, reach - 1, partner, 2 * (reach - 1)) AS (artist, amount)"
            ),
        ]
    )


def _count_ensemble_triangles(sections: EnsembleSections) -> DataFrame:
    """Count closed walks with no external edge, from the sizes of each triple of mutually adjacent sections."""
    adjacency = sections.meetings
    wedges = tiled_join(
        adjacency, adjacency.toDF("section", "third", "third_size"), ["section"]
    )
    closed_wedges = skew_join(
        wedges,
        adjacency.toDF("other", "third", "size"),
        ["other", "third"],
        "left_semi",
    )
    walk_count_expr = "(size - int(other = section)) * (third_size - int(third = section) - int(third = other))"
    return sections.per_member(
        closed_wedges.selectExpr("section", f"{walk_count_expr} AS amount")
    )
