"""Exact top-N related tracks by playlist co-occurrence.

Three optimizations avoid generating all track pairs of a long playlist. Tracks in only one playlist are dropped.
Tracks with identical playlists form an *equivalence class*, which is compared once, using its smallest URI.
Prefix filtering skips each class's longest playlist, which loses no pairs because a match needs two shared playlists.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr

from trackmart.catalog import CHART_LENGTH
from trackmart.feeds.pages import extract_track_observations
from trackmart.operators.joins import skew_join
from trackmart.operators.pairs import tiled_join
from trackmart.operators.ranking import top_per_group
from trackmart.operators.sets import group_identical_sets
from trackmart.sources.scratch import materialize


def find_related_tracks(pages: DataFrame, top_n: int = CHART_LENGTH) -> DataFrame:
    """Return each track's `top_n` matches, ranked by playlist Jaccard similarity, then shared playlists, then URI."""
    memberships = materialize(
        extract_track_observations(pages)
        .selectExpr("track_uri AS set_id", "playlist_id AS item")
        .distinct()
    )
    tracks = materialize(group_identical_sets(memberships).filter("size >= 2"))
    representatives = tracks.filter("set_id = original").select("set_id", "size")
    self_pairs = representatives.selectExpr(
        "set_id AS original",
        "set_id AS partner",
        "size AS shared_playlists",
        "1D AS jaccard",
    )
    class_pairs = self_pairs.unionByName(
        _cooccurrence_pairs(
            materialize(skew_join(memberships, representatives, ["set_id"]))
        )
    )

    # Keep one extra candidate per class, because a self-match may be filtered out later.
    similarity_order = [desc("jaccard"), desc("shared_playlists")]
    nearest_classes = top_per_group(
        class_pairs, ["original"], [*similarity_order, "partner"], top_n + 1, "place"
    ).drop("place")
    top_members = top_per_group(tracks, ["original"], ["set_id"], top_n + 1, "place")
    candidates = skew_join(
        nearest_classes,
        top_members.selectExpr("original AS partner", "set_id AS related_uri"),
        ["partner"],
    )
    top_candidates = top_per_group(
        candidates, ["original"], [*similarity_order, "related_uri"], top_n + 1, "place"
    )
    track_candidates = skew_join(
        tracks.selectExpr("set_id AS track_uri", "original"),
        top_candidates,
        ["original"],
    )
    matches = track_candidates.filter("track_uri != related_uri")
    return top_per_group(
        matches, ["track_uri"], ["place"], top_n, "list_position"
    ).select("track_uri", "list_position", "related_uri", "shared_playlists", "jaccard")


def _cooccurrence_pairs(memberships: DataFrame) -> DataFrame:
    """Return all pairs of classes that share at least two playlists, in both directions.

    The self-join excludes each class's longest playlist. Only the shorter of those two can be shared, so a
    single membership lookup completes the count.
    """
    prefixes = materialize(_exclude_longest_playlist(memberships))
    left, right = (
        prefixes.toDF("item", side, f"{side}_size", f"{side}_longest")
        for side in ("one", "other")
    )
    pairs = (
        tiled_join(left, right, ["item"])
        .filter("one < other")
        .groupBy(
            "one",
            "other",
            expr("one_size + other_size AS sizes"),
            expr("least(one_longest, other_longest).item AS left_out"),
            expr("one_longest > other_longest AS ask_one"),
        )
        .count()
        .withColumn("asked", expr("IF(ask_one, one, other)"))
    )
    membership_lookup = memberships.selectExpr(
        "set_id AS asked", "item AS left_out", "1 AS also"
    )
    return (
        skew_join(pairs, membership_lookup, ["asked", "left_out"], "left")
        .withColumn("shared_playlists", expr("count + coalesce(also, 0)"))
        .filter("shared_playlists >= 2")
        .selectExpr(
            "stack(2, one, other, other, one) AS (original, partner)",
            "shared_playlists",
            "shared_playlists / (sizes - shared_playlists) AS jaccard",
        )
    )


def _exclude_longest_playlist(memberships: DataFrame) -> DataFrame:
    """Drop each class's longest playlist, by class count, and return `item`, `set_id`, `size` and `longest`."""
    playlist_lengths = memberships.groupBy("item").agg(count("*").alias("length"))
    longest_playlists = (
        skew_join(memberships, playlist_lengths, ["item"])
        .groupBy("set_id")
        .agg(expr("max(struct(length, item)) AS longest"))
    )
    prefixes = skew_join(memberships, longest_playlists, ["set_id"]).filter(
        "item != longest.item"
    )
    return prefixes.select("item", "set_id", "size", "longest")
