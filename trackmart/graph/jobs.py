"""Jobs that analyse the collaboration graph."""

from pyspark.sql import DataFrame, SparkSession

from trackmart.catalog import track_artists
from trackmart.graph.communities import detect_communities
from trackmart.graph.distance import compute_distances_from_hub
from trackmart.graph.influence import influence
from trackmart.graph.network import CollaborationGraph, artists
from trackmart.graph.suggestions import suggestions
from trackmart.graph.triangles import triangles
from trackmart.operators.components import connected_components, star_edges
from trackmart.sources.inputs import read_all_tracks
from trackmart.sources.scratch import materialize


def collab_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists into connected components based on shared tracks."""
    credits = _load_credits(spark, data_dir)
    edges = star_edges(credits, ["track_uri"], "artist_name")
    return connected_components(artists(credits), edges).withColumnRenamed(
        "node", "artist_name"
    )


def collab_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each artist's influence by PageRank, weighting edges by their number of shared tracks."""
    return influence(CollaborationGraph(_load_credits(spark, data_dir)))


def collab_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's shortest-path distance from the artist with the most collaborators."""
    return compute_distances_from_hub(
        CollaborationGraph(_load_credits(spark, data_dir))
    )


def collab_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities: connected groups of artists who collaborate far more within the group than outside it."""
    return detect_communities(_load_credits(spark, data_dir))


def collab_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's triangle count and local clustering coefficient."""
    return triangles(CollaborationGraph(_load_credits(spark, data_dir)))


def collab_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five new partners to each artist, with whom they have two or more collaborators in common."""
    return suggestions(_load_credits(spark, data_dir))


def _load_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(track_artists(read_all_tracks(spark, data_dir)))
