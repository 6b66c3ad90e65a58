"""Track-level views of the catalog.

The track tables have one row per playlist addition, and rows for the same track may conflict. These views
consolidate them by non-null `track_uri`. Map-side aggregation avoids shuffling every row of a frequently
added track.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from trackmart.operators.rows import explode_comma_list

POPULARITY_THRESHOLD = 50
MAX_POPULARITY = 100
CHART_LENGTH = 20


def valid_popularity() -> Column:
    """Return `popularity`, or null if it is out of range; some historic values are ten times too large."""
    return expr(f"IF(popularity BETWEEN 0 AND {MAX_POPULARITY}, popularity, NULL)")


def filter_identified_tracks(tracks: DataFrame) -> DataFrame:
    """Return the rows with a non-null `track_uri`."""
    return tracks.filter("track_uri IS NOT NULL")


def aggregate_track_facts(tracks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per track. A column is null if no row has a value for it; Spark prunes unused ones.

    `popularity` is the maximum valid value, and `is_popular` is true if any value, valid or not, exceeds the
    threshold. `release_year` and `track_name` take the minimum. `extra_aggs` are additional aggregate expressions.
    """
    return (
        filter_identified_tracks(tracks)
        .groupBy("track_uri")
        .agg(
            F.max(valid_popularity()).alias("popularity"),
            expr(f"max(popularity) > {POPULARITY_THRESHOLD} AS is_popular"),
            expr("year(min(release_date)) AS release_year"),
            expr("min(track_name) AS track_name"),
            *extra_aggs,
        )
    )


def track_genres(tracks: DataFrame) -> DataFrame:
    """Return distinct pairs of `track_uri` and non-empty `genre` across all rows of each track."""
    return _explode_track_list(tracks, "artist_genres", "genre")


def track_artists(tracks: DataFrame) -> DataFrame:
    """Return distinct pairs of `track_uri` and non-empty `artist_name` across all rows of each track."""
    return _explode_track_list(tracks, "artist_names", "artist_name")


def track_artist_uris(tracks: DataFrame) -> DataFrame:
    """Return distinct pairs of `track_uri` and exploded, non-empty `artist_uri` across all rows of each track."""
    return _explode_track_list(tracks, "artist_uri", "artist_uri")


def count_artists_per_track(credits: DataFrame) -> DataFrame:
    """Count the artists per track as `lineup_size`, given the output of `track_artists`."""
    return credits.groupBy("track_uri").agg(count("*").alias("lineup_size"))


def _explode_track_list(tracks: DataFrame, list_col: str, output_col: str) -> DataFrame:
    exploded = explode_comma_list(
        filter_identified_tracks(tracks).select("track_uri", list_col),
        list_col,
        output_col,
    )
    return (
        exploded.filter(f"{output_col} != ''")
        .select("track_uri", output_col)
        .distinct()
    )
