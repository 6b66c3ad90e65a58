"""Track master records and the track-to-artist bridge table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, trim

from trackmart.catalog import filter_identified_tracks
from trackmart.feeds.lookups import get_latest_names
from trackmart.operators.joins import skew_join

_MASTER_TEXT_COLUMNS = [
    "track_name",
    "artist_names",
    "artist_genres",
    "album_uri",
    "label",
    "isrc",
]
_MASTER_VALUE_COLUMNS = ["release_date", "popularity"]


def build_master_records(tracks: DataFrame) -> DataFrame:
    """Pick one non-empty value per track and field, preferring live over historic, then latest, then smallest."""
    non_empty_conditions = {name: f"{name} != ''" for name in _MASTER_TEXT_COLUMNS}
    non_empty_conditions |= {
        name: f"{name} IS NOT NULL" for name in _MASTER_VALUE_COLUMNS
    }
    best_values = [
        expr(
            f"min_by({name}, struct(is_historic, is_undated, age, {name})) FILTER (WHERE {condition}) AS {name}"
        )
        for name, condition in non_empty_conditions.items()
    ]
    return (
        filter_identified_tracks(tracks)
        .selectExpr(
            "*",
            "feed != 'live' AS is_historic",
            "added_at IS NULL AS is_undated",
            "-unix_micros(added_at) AS age",
        )
        .groupBy("track_uri")
        .agg(
            *best_values,
            F.min("added_at").alias("first_added_at"),
            count("*").alias("row_count"),
        )
    )


def build_artist_bridge(tracks: DataFrame, artist_lookups: DataFrame) -> DataFrame:
    """Build one row per track and artist URI, with the earliest credit position and the latest artist name."""
    credits = (
        filter_identified_tracks(tracks)
        .selectExpr("track_uri", "posexplode(split(artist_uri, ',')) AS (place, piece)")
        .withColumn("artist_uri", trim("piece"))
        .filter("artist_uri != ''")
        .groupBy("track_uri", "artist_uri")
        .agg((F.min("place") + 1).alias("credit_position"))
    )
    return skew_join(credits, get_latest_names(artist_lookups), ["artist_uri"], "left")
