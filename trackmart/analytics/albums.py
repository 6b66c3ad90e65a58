"""Album summaries and copyright holder statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    expr,
    inline,
    regexp_extract,
    regexp_replace,
    trim,
)

from trackmart.catalog import filter_identified_tracks, valid_popularity
from trackmart.feeds.lookups import get_latest_details
from trackmart.functions.numbers import finite_or_null

# Matches a copyright notice prefix: an optional symbol, then an optional year (capture group 1).
_COPYRIGHT_PREFIX_PATTERN = r"\A(?:(?:©|℗|\(C\)|\(P\)) *)?(?:([0-9]{4}) )?"


def summarize_albums(tracks: DataFrame) -> DataFrame:
    """Aggregate each album's distinct tracks into counts, total duration, average popularity and top track."""
    album_tracks = (
        filter_identified_tracks(tracks)
        .filter("album_uri IS NOT NULL")
        .groupBy("album_uri", "track_uri")
        .agg(
            F.min("release_date").alias("release_date"),
            F.max(finite_or_null(col("duration_min"))).alias("minutes"),
            F.max(valid_popularity()).alias("popularity"),
            bool_or("explicit").alias("explicit"),
        )
    )
    return album_tracks.groupBy("album_uri").agg(
        expr("min(release_date) AS release_date"),
        expr("count(*) AS track_count"),
        expr("count_if(explicit) AS explicit_tracks"),
        expr("sum(minutes) AS total_minutes"),
        expr("avg(popularity) AS avg_popularity"),
        expr(
            "min_by(track_uri, struct(popularity IS NULL, -popularity, track_uri)) AS top_track_uri"
        ),
    )


def copyright_holders(album_lookups: DataFrame) -> DataFrame:
    """Return the album count and year range per notice type and holder, using each album's latest notices."""
    notices = get_latest_details(album_lookups, "album_id", "copyrights").select(
        "album_id", inline("copyrights")
    )
    notice_text = trim("text")
    return (
        notices.select(
            "album_id",
            expr("coalesce(type, '') AS notice_type"),
            trim(regexp_replace(notice_text, _COPYRIGHT_PREFIX_PATTERN, "")).alias(
                "holder"
            ),
            regexp_extract(notice_text, _COPYRIGHT_PREFIX_PATTERN, 1)
            .try_cast("int")
            .alias("year"),
        )
        .filter("holder != ''")
        .groupBy("notice_type", "holder")
        .agg(
            count_distinct("album_id").alias("album_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
