"""Charts and statistics per genre."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, lag, when

from trackmart.catalog import (
    CHART_LENGTH,
    filter_identified_tracks,
    track_artists,
    aggregate_track_facts,
    track_genres,
)
from trackmart.functions.times import decade
from trackmart.operators.joins import skew_join
from trackmart.operators.pairs import tiled_join
from trackmart.operators.ranking import most_frequent, top_per_group
from trackmart.sources.scratch import materialize


def get_top_tracks(tracks: DataFrame) -> DataFrame:
    """Return the most popular tracks per genre, breaking ties by ascending URI."""
    rated_tracks = (
        aggregate_track_facts(tracks)
        .filter("popularity IS NOT NULL")
        .select("track_uri", "track_name", "popularity")
    )
    genre_tracks = track_genres(tracks).join(rated_tracks, "track_uri")
    chart = top_per_group(
        genre_tracks,
        ["genre"],
        [desc("popularity"), "track_uri"],
        CHART_LENGTH,
        "chart_position",
    )
    return chart.select(
        "genre", "chart_position", "track_uri", "track_name", "popularity"
    )


def get_top_artists_by_decade(tracks: DataFrame) -> DataFrame:
    """Return the artists with the most tracks per genre and release decade, breaking ties by ascending name."""
    genres_with_decade = _get_track_genres_with_year(tracks).withColumn(
        "decade", decade(col("release_year"))
    )
    track_counts = (
        skew_join(track_artists(tracks), genres_with_decade, ["track_uri"])
        .groupBy("genre", "decade", "artist_name")
        .agg(count("*").alias("track_count"))
    )
    order_by = [desc("track_count"), "artist_name"]
    chart = top_per_group(
        track_counts, ["genre", "decade"], order_by, CHART_LENGTH, "chart_position"
    )
    return chart.select(
        "genre", "decade", "chart_position", "artist_name", "track_count"
    )


def compute_share_trend(tracks: DataFrame) -> DataFrame:
    """Compute each genre's share of tracks per release year, with its prior-year share and cumulative track count."""
    genres_with_year = _get_track_genres_with_year(tracks)
    year_totals = genres_with_year.groupBy("release_year").agg(
        count_distinct("track_uri").alias("year_tracks")
    )
    previous_share_defaults = year_totals.selectExpr(
        "release_year + 1 AS release_year", "0D AS share_if_absent"
    )
    shares = (
        genres_with_year.groupBy("genre", "release_year")
        .agg(count("*").alias("track_count"))
        .join(year_totals, "release_year")
        .join(previous_share_defaults, "release_year", "left")
        .withColumn("year_share", expr("track_count / year_tracks"))
    )
    genre_window = Window.partitionBy("genre").orderBy("release_year")
    has_previous_year = (
        lag("release_year").over(genre_window) == col("release_year") - 1
    )
    previous_share = when(
        has_previous_year, lag("year_share").over(genre_window)
    ).otherwise(col("share_if_absent"))
    return shares.select(
        "genre",
        "release_year",
        "track_count",
        "year_share",
        previous_share.alias("previous_share"),
        F.sum("track_count").over(genre_window).alias("cumulative_tracks"),
    )


def compute_cooccurrence(tracks: DataFrame) -> DataFrame:
    """Compute the shared track count, Jaccard similarity and lift for each pair of co-occurring genres."""
    genre_tags = materialize(track_genres(tracks))
    left = genre_tags.toDF("track_uri", "genre_a")
    right = genre_tags.toDF("track_uri", "genre_b")
    pair_counts = (
        tiled_join(left, right, ["track_uri"])
        .filter("genre_a < genre_b")
        .groupBy("genre_a", "genre_b")
        .agg(count("*").alias("shared_tracks"))
    )
    genre_counts = genre_tags.groupBy("genre").count()
    return (
        pair_counts.join(genre_counts.toDF("genre_a", "tracks_a"), "genre_a")
        .join(genre_counts.toDF("genre_b", "tracks_b"), "genre_b")
        .withColumn(
            "all_tracks", genre_tags.select(count_distinct("track_uri")).scalar()
        )
        .selectExpr(
            "genre_a",
            "genre_b",
            "shared_tracks",
            "shared_tracks / (tracks_a + tracks_b - shared_tracks) AS jaccard",
            "double(shared_tracks) * all_tracks / (double(tracks_a) * tracks_b) AS lift",
        )
    )


def label_concentration(tracks: DataFrame) -> DataFrame:
    """Return each genre's top label and Herfindahl index (the sum of squared label shares)."""
    track_labels = most_frequent(
        filter_identified_tracks(tracks).filter("label != ''"), ["track_uri"], "label"
    )
    return (
        track_genres(tracks)
        .join(track_labels, "track_uri")
        .groupBy("genre", "label")
        .agg(count("*").alias("tracks"))
        .groupBy("genre")
        .agg(
            expr("sum(tracks) AS track_count"),
            expr("count(*) AS label_count"),
            expr("min_by(label, struct(-tracks, label)) AS top_label"),
            expr("max(tracks) / sum(tracks) AS top_share"),
            expr("sum(pow(tracks, 2)) / pow(sum(tracks), 2) AS concentration"),
        )
    )


def _get_track_genres_with_year(tracks: DataFrame) -> DataFrame:
    release_years = (
        aggregate_track_facts(tracks)
        .select("track_uri", "release_year")
        .filter("release_year IS NOT NULL")
    )
    return track_genres(tracks).join(release_years, "track_uri")
