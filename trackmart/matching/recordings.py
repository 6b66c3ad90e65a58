"""Cluster track URIs that are releases of the same recording."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lower, translate, trim, upper, when

from trackmart.catalog import filter_identified_tracks
from trackmart.functions.lists import first_piece
from trackmart.operators.components import connected_components, star_edges
from trackmart.sources.scratch import materialize


def normalize_isrc(isrc: Column | str) -> Column:
    """Uppercase the ISRC and strip hyphens and spaces; return null unless it is then 12 alphanumeric characters."""
    normalized = upper(translate(isrc, "- ", ""))
    return when(normalized.rlike(r"\A[A-Z0-9]{12}\z"), normalized)


def cluster_recordings(tracks: DataFrame) -> DataFrame:
    """Return each track with the smallest URI and the size of its recording cluster.

    Two tracks match if they share an ISRC, or both a title and a lead artist. Matches are transitive.
    """
    match_keys = materialize(
        filter_identified_tracks(tracks)
        .select(
            "track_uri",
            normalize_isrc("isrc").alias("code"),
            trim(lower("track_name")).alias("title"),
            first_piece("artist_uri").alias("lead"),
        )
        .distinct()
    )
    isrc_edges = star_edges(
        match_keys.filter("code IS NOT NULL"), ["code"], "track_uri"
    )
    title_edges = star_edges(
        match_keys.filter("title != '' AND lead != ''"), ["title", "lead"], "track_uri"
    )
    clusters = connected_components(
        match_keys.select("track_uri").distinct(), isrc_edges.union(title_edges)
    )
    return clusters.toDF("track_uri", "recording_uri", "recording_size")
