"""Degrees of separation from the highest-degree artist, by breadth-first search.

Each iteration joins only the latest layer, the *frontier*, which is materialized so that Spark knows its size
and can broadcast it while it is small. The graph is undirected, so a neighbour of the frontier is unvisited
unless it is in one of the last two layers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from trackmart.graph.network import CollaborationGraph
from trackmart.operators.joins import skew_join
from trackmart.operators.rows import union_all
from trackmart.sources.scratch import materialize, materialize_with_metrics, release

# Compact completed layers once there are this many, to keep the query plan small on long paths.
MAX_LAYERS = 12


def compute_distances_from_hub(graph: CollaborationGraph) -> DataFrame:
    """Return each artist's `distance` from the hub, null if unreachable, and their predecessor, `via_artist`.

    Ties between predecessors go to the smallest name. The search has no depth limit and stops when an
    iteration finds no unvisited artists.
    """
    hub_candidates = graph.degrees().union(graph.artists.selectExpr("artist_name", "0"))
    hub = hub_candidates.orderBy(desc("degree"), "artist").limit(1)
    layer = hub.selectExpr(
        "artist AS artist_name", "0 AS distance", "string(NULL) AS via_artist"
    )
    layers: list[DataFrame] = []
    while True:
        frontier, metrics = materialize_with_metrics(layer, artists=count("*"))
        layers.append(frontier)
        if not metrics["artists"]:
            return graph.artists.join(union_all(layers), "artist_name", "left")
        if len(completed := layers[:-2]) >= MAX_LAYERS:
            layers[:-2] = [materialize(union_all(completed))]
            release(*completed)
        layer = _expand_frontier(frontier, graph).join(
            union_all(layers[-2:]), "artist_name", "left_anti"
        )


def _expand_frontier(frontier: DataFrame, graph: CollaborationGraph) -> DataFrame:
    """Return the frontier's neighbours via edges or ensembles, each with its smallest predecessor by name."""
    sources = frontier.selectExpr(
        "artist_name AS via_artist", "distance + 1 AS distance"
    )
    edges = graph.links.selectExpr("artist AS via_artist", "partner AS artist_name")
    neighbors = skew_join(edges, sources, ["via_artist"])
    if graph.has_ensembles:
        ensemble_credits = graph.seats.selectExpr(
            "track_uri", "artist_name AS via_artist"
        )
        frontier_credits = skew_join(ensemble_credits, sources, ["via_artist"])
        reached_tracks = frontier_credits.groupBy("track_uri", "distance").agg(
            F.min("via_artist").alias("via_artist")
        )
        neighbors = neighbors.unionByName(
            skew_join(graph.seats, reached_tracks, ["track_uri"]).select(
                neighbors.columns
            )
        )
    return neighbors.groupBy("artist_name", "distance").agg(
        F.min("via_artist").alias("via_artist")
    )
