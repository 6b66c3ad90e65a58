"""Find artists and albums with missing or stale lookups for the fetcher to request next."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, unix_seconds

from trackmart.feeds.pages import page_items
from trackmart.functions.times import DAY
from trackmart.operators.joins import skew_join

STALE_AFTER_DAYS = 30

_ENTITY_KEY = ["kind", "entity_id"]


def find_missing_lookups(
    pages: DataFrame, artist_lookups: DataFrame, album_lookups: DataFrame
) -> DataFrame:
    """Return the artists and albums referenced in `pages` that have no lookup result, with their track counts."""
    fetch_times = _latest_fetch_times(artist_lookups, album_lookups)
    return _aggregate_by_entity(
        skew_join(_entity_references(pages), fetch_times, _ENTITY_KEY, "left_anti")
    )


def find_stale_lookups(
    pages: DataFrame,
    artist_lookups: DataFrame,
    album_lookups: DataFrame,
    stale_after_days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Return the artists and albums whose latest lookup was at least `stale_after_days` old when last polled."""
    return (
        _aggregate_by_entity(_entity_references(pages))
        .join(_latest_fetch_times(artist_lookups, album_lookups), _ENTITY_KEY)
        .withColumn(
            "age_days",
            floor(
                (unix_seconds("last_polled_at") - unix_seconds("last_fetched_at")) / DAY
            ),
        )
        .filter(col("age_days") >= stale_after_days)
    )


def _entity_references(pages: DataFrame) -> DataFrame:
    """Return one row per entity and track, with the latest `polled_at`."""
    return (
        page_items(pages, "track.uri", "track.artists.id", "track.album.id")
        .selectExpr(
            "polled_at",
            "track.uri AS track_uri",
            "stack(2, 'artist', track.artists.id, 'album', array(track.album.id)) AS (kind, ids)",
        )
        .withColumn("entity_id", explode("ids"))
        .filter("entity_id IS NOT NULL")
        .groupBy(*_ENTITY_KEY, "track_uri")
        .agg(F.max("polled_at").alias("polled_at"))
    )


def _aggregate_by_entity(references: DataFrame) -> DataFrame:
    return references.groupBy(*_ENTITY_KEY).agg(
        count("track_uri").alias("track_count"),
        F.max("polled_at").alias("last_polled_at"),
    )


def _latest_fetch_times(
    artist_lookups: DataFrame, album_lookups: DataFrame
) -> DataFrame:
    artists = artist_lookups.selectExpr(
        "'artist' AS kind", "artist_id AS entity_id", "fetched_at"
    )
    albums = album_lookups.selectExpr(
        "'album' AS kind", "album_id AS entity_id", "fetched_at"
    )
    return (
        artists.unionByName(albums)
        .groupBy(*_ENTITY_KEY)
        .agg(F.max("fetched_at").alias("last_fetched_at"))
    )
