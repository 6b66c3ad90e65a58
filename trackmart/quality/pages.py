"""Detect invalid records and schema drift in the live feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, inline

from trackmart.feeds.pages import with_items, with_parsed_items
from trackmart.schemas import PAGE_ITEM
from trackmart.sources.scratch import materialize_with_metrics

_ITEM_ERROR_SQL = """
    CASE WHEN item.track IS NULL THEN 'no_track'
         WHEN item.track.uri IS NULL THEN 'no_track_uri'
         WHEN coalesce(array_size(item.track.artists), 0) = 0
              OR exists(item.track.artists, artist -> artist.id IS NULL) THEN 'no_artist_id'
         WHEN item.track.album.id IS NULL THEN 'no_album_id'
         WHEN item.track.external_ids.isrc IS NULL THEN 'no_isrc' END"""


def find_page_errors(pages: DataFrame) -> DataFrame:
    """Return one row per unparseable page, including its `body`, and one per item missing a required field."""
    parsed = with_items(
        pages, "track.uri", "track.artists.id", "track.album.id", "track.external_ids"
    )
    return (
        parsed.filter("items IS NULL OR size(items) > 0")
        .selectExpr(
            "page_id",
            "playlist_id",
            "IF(items IS NULL, body, NULL) AS body",
            "posexplode_outer(items) AS (item_index, item)",
        )
        .selectExpr(
            "page_id",
            "item_index",
            "playlist_id",
            "item.track.uri AS track_uri",
            f"IF(item_index IS NULL, 'unreadable', {_ITEM_ERROR_SQL}) AS reason",
            "body",
        )
        .filter("reason IS NOT NULL")
    )


def profile_track_fields(pages: DataFrame) -> DataFrame:
    """Count how often each track field is present, null or absent, and report when it was first and last seen.

    Tracks are parsed as maps to capture undeclared fields. There are few distinct combinations of present and
    null fields, so these are pre-aggregated before exploding to one row per field.
    """
    tracks = with_parsed_items(pages, "struct<track: map<string, string>>").select(
        "polled_at", inline("items")
    )
    field_sets, metrics = materialize_with_metrics(
        tracks.filter("track IS NOT NULL")
        .groupBy(
            expr("array_distinct(map_keys(track)) AS present"),
            expr(
                "filter(map_entries(track), field -> field.value IS NULL).key AS nulls"
            ),
        )
        .agg(
            expr("count(*) AS tracks"),
            expr("min(polled_at) AS since"),
            expr("max(polled_at) AS until"),
        ),
        tracks=expr("coalesce(sum(tracks), 0)"),
    )
    is_declared = col("field_name").isin(PAGE_ITEM["track"].dataType.fieldNames())
    return (
        field_sets.withColumn("field_name", explode("present"))
        .groupBy("field_name", is_declared.alias("is_declared"))
        .agg(
            expr("sum(tracks) AS present_count"),
            expr("sum(IF(array_contains(nulls, field_name), tracks, 0)) AS null_count"),
            expr(f"{metrics['tracks']} - sum(tracks) AS absent_count"),
            expr("min(since) AS first_polled_at"),
            expr("max(until) AS last_polled_at"),
        )
    )
