"""Artist profiles and charts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lag,
    try_divide,
)

from trackmart.catalog import (
    CHART_LENGTH,
    count_artists_per_track,
    track_artist_uris,
    track_artists,
    aggregate_track_facts,
)
from trackmart.feeds.lookups import get_latest_names
from trackmart.functions.lists import first_piece
from trackmart.graph.network import CollaborationGraph
from trackmart.matching.recordings import cluster_recordings
from trackmart.operators.joins import skew_join
from trackmart.operators.ranking import most_frequent
from trackmart.sources.scratch import materialize


def summarize_careers(tracks: DataFrame) -> DataFrame:
    """Return each artist's track counts, active years, longest gap between release years and collaborator count."""
    credits = materialize(track_artists(tracks))
    artist_window = Window.partitionBy("artist_name").orderBy("release_year")
    career_stats = (
        skew_join(credits, aggregate_track_facts(tracks), ["track_uri"])
        .groupBy("artist_name", "release_year")
        .agg(count("*").alias("tracks"), count_if("is_popular").alias("popular"))
        .withColumn(
            "pause", col("release_year") - lag("release_year").over(artist_window)
        )
        .groupBy("artist_name")
        .agg(
            expr("sum(tracks) AS track_count"),
            expr("sum(popular) AS popular_tracks"),
            expr("int(count(release_year)) AS active_years"),
            expr("min(release_year) AS first_year"),
            expr("max(release_year) AS last_year"),
            expr("max(pause) AS longest_pause"),
        )
    )
    collaborator_counts = (
        CollaborationGraph(credits).degrees().toDF("artist_name", "collaborators")
    )
    return career_stats.join(collaborator_counts, "artist_name", "left").selectExpr(
        "artist_name",
        "track_count",
        "popular_tracks",
        "coalesce(collaborators, 0) AS collaborators",
        "active_years",
        "first_year",
        "last_year",
        "longest_pause",
    )


def find_label_changes(tracks: DataFrame) -> DataFrame:
    """Find release dates where a lead artist's most frequent label changed from their previous release date."""
    releases = tracks.withColumn("artist_name", first_piece("artist_names")).filter(
        "artist_name != '' AND label != '' AND release_date IS NOT NULL"
    )
    artist_window = Window.partitionBy("artist_name").orderBy("release_date")
    return (
        most_frequent(releases, ["artist_name", "release_date"], "label")
        .select(
            "artist_name",
            "release_date",
            lag("label").over(artist_window).alias("from_label"),
            col("label").alias("to_label"),
            lag("release_date").over(artist_window).alias("previous_release_date"),
        )
        .filter("from_label != to_label")
    )


def compute_collaboration_lift(tracks: DataFrame) -> DataFrame:
    """Compare the average popularity of collaborations and solo tracks for artists who have both."""
    credits = track_artists(tracks)
    rated_tracks = (
        aggregate_track_facts(tracks)
        .filter("popularity IS NOT NULL")
        .join(count_artists_per_track(credits), "track_uri")
    )
    return (
        skew_join(credits, rated_tracks, ["track_uri"])
        .groupBy("artist_name")
        .agg(
            expr("count_if(lineup_size = 1) AS solo_tracks"),
            expr("count_if(lineup_size > 1) AS shared_tracks"),
            expr("avg(popularity) FILTER (WHERE lineup_size = 1) AS solo_popularity"),
            expr("avg(popularity) FILTER (WHERE lineup_size > 1) AS shared_popularity"),
        )
        .filter("solo_tracks > 0 AND shared_tracks > 0")
        .withColumn("lift", try_divide("shared_popularity", "solo_popularity"))
    )


def rank_by_recording_count(tracks: DataFrame, artist_lookups: DataFrame) -> DataFrame:
    """Return the top artist URIs by distinct recordings (see `cluster_recordings`), breaking ties by ascending URI."""
    return (
        skew_join(track_artist_uris(tracks), cluster_recordings(tracks), ["track_uri"])
        .groupBy("artist_uri")
        .agg(
            count_distinct("recording_uri").alias("recording_count"),
            count("*").alias("track_count"),
        )
        .join(get_latest_names(artist_lookups), "artist_uri", "left")
        .select("artist_uri", "artist_name", "recording_count", "track_count")
        .orderBy(desc("recording_count"), "artist_uri")
        .limit(CHART_LENGTH)
    )
