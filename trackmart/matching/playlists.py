"""Detect duplicate and near-duplicate playlists."""

from fractions import Fraction

from pyspark.sql import DataFrame

from trackmart.feeds.pages import extract_track_observations
from trackmart.operators.joins import skew_join
from trackmart.operators.pairs import tiled_join
from trackmart.operators.sets import group_identical_sets, set_similarity_join
from trackmart.sources.scratch import materialize

MIN_TRACKS = 5
MIN_SIMILARITY = Fraction(1, 2)


def find_near_duplicate_playlists(pages: DataFrame) -> DataFrame:
    """Return playlist pairs with Jaccard similarity >= 0.5 over all tracks ever observed in them.

    Exact duplicates are compared once, through a representative (`original`), and expanded only for the result.
    """
    memberships = materialize(
        extract_track_observations(pages)
        .selectExpr("playlist_id AS set_id", "track_uri AS item")
        .distinct()
    )
    playlists = materialize(
        group_identical_sets(memberships).filter(f"size >= {MIN_TRACKS}")
    )
    representatives = playlists.filter("set_id = original")
    similar_pairs = set_similarity_join(
        skew_join(memberships, representatives, ["set_id"], "left_semi"), MIN_SIMILARITY
    ).selectExpr(
        "large_id",
        "small_id",
        "shared",
        "shared / (large_size + small_size - shared) AS jaccard",
    )
    duplicate_groups = (
        playlists.filter("set_id != original").select("original", "size").distinct()
    )
    pairs = similar_pairs.union(
        duplicate_groups.selectExpr("original", "original", "size", "1D")
    )

    group_members = playlists.select("original", "set_id")
    left_expanded = materialize(
        skew_join(pairs, group_members.toDF("large_id", "one"), ["large_id"])
    )
    return (
        tiled_join(left_expanded, group_members.toDF("small_id", "other"), ["small_id"])
        .filter("large_id != small_id OR one < other")
        .selectExpr(
            "least(one, other) AS playlist_a",
            "greatest(one, other) AS playlist_b",
            "shared AS shared_tracks",
            "jaccard",
        )
    )
