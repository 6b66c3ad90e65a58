"""Artist models. Each comma-separated token of `artist_names` counts as an artist, including the empty string."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    collect_set,
    count,
    count_distinct,
    desc,
    flatten,
    size,
    sort_array,
    when,
)

from trackmart.catalog import CHART_LENGTH, filter_identified_tracks
from trackmart.functions.lists import joined, piece_count
from trackmart.models.totals import aggregates_for
from trackmart.operators.pairs import tiled_join
from trackmart.operators.rows import explode_comma_list
from trackmart.sources.scratch import materialize


def collaborations(tracks: DataFrame) -> DataFrame:
    """Return each artist pair's shared track count and the titles under which `artist_a` is credited on them.

    Credits are deduplicated before pairing, so a popular track's many rows and titles cause no join fan-out. Very
    long credit lists are paired across many tasks. The titles are concatenated into one value and never truncated.
    """
    exploded = explode_comma_list(
        filter_identified_tracks(tracks), "artist_names", "artist_a"
    )
    credits = materialize(
        exploded.groupBy("track_uri", "artist_a").agg(
            collect_set("track_name").alias("titles")
        )
    )
    titles = sort_array(array_distinct(flatten(collect_set("titles"))))
    return (
        tiled_join(
            credits,
            credits.selectExpr("track_uri", "artist_a AS artist_b"),
            ["track_uri"],
        )
        .filter("artist_a < artist_b")
        .groupBy("artist_a", "artist_b")
        .agg(
            count("*").alias("collaboration_count"),
            when(size(titles) > 0, joined(titles)).alias("track_names"),
        )
    )


def label_relationships(tracks: DataFrame) -> DataFrame:
    """Count occurrences per artist, label, track, release date and number of co-credited artists."""
    with_collaboration_count = tracks.withColumn(
        "collaboration_count", piece_count("artist_names") - 1
    )
    return (
        explode_comma_list(with_collaboration_count, "artist_names", "artist_name")
        .groupBy(
            "artist_name",
            "label",
            "track_name",
            "track_uri",
            "release_date",
            "collaboration_count",
        )
        .agg(aggregates_for(tracks).track_rows.alias("track_count"))
    )


def by_popularity(tracks: DataFrame) -> DataFrame:
    """Return each artist's mean popularity across their rows and their distinct track count."""
    return (
        explode_comma_list(tracks, "artist_names", "artist_name")
        .groupBy("artist_name")
        .agg(
            aggregates_for(tracks).popularity_mean.alias("avg_popularity"),
            count_distinct("track_uri").alias("track_count"),
        )
    )


def most_prolific(tracks: DataFrame, ranked: DataFrame | None = None) -> DataFrame:
    """Return the top artists by distinct track count, breaking ties by ascending name.

    Pass a stored result of `by_popularity(tracks)` as `ranked` to avoid recomputing it.
    """
    artists = (by_popularity(tracks) if ranked is None else ranked).select(
        "artist_name", "track_count"
    )
    return artists.orderBy(desc("track_count"), "artist_name").limit(CHART_LENGTH)
