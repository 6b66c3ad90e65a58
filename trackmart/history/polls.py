"""Change tracking across polls: track popularity, playlist contents and label presence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count_distinct, explode, expr, lag, lead

from trackmart.feeds import pages as feed
from trackmart.operators.joins import as_of_join, skew_join
from trackmart.operators.periods import build_validity_periods
from trackmart.plans.derived import KeyedDerivedTable, TimelineSpec
from trackmart.sources.scratch import materialize
from trackmart.sources.warehouse import Warehouse


def merge_into_popularity_history(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Merge a batch of pages into `popularity_history`, closing any superseded periods."""
    timeline = TimelineSpec("track_uri", "polled_at", "valid_from", popularity_periods)
    history = KeyedDerivedTable(warehouse, "popularity_history", timeline)
    return history.add(
        feed.aggregate_popularity_readings(feed.extract_popularity_observations(pages))
    )


def popularity_periods(sightings: DataFrame) -> DataFrame:
    """Build periods of constant popularity. One reading per track and poll time keeps window partitions small."""
    periods = build_validity_periods(
        feed.aggregate_popularity_readings(sightings),
        "track_uri",
        "polled_at",
        "popularity",
    )
    return periods.selectExpr(
        "track_uri", "valid_from", "valid_to", "popularity", "observations AS readings"
    )


def playlist_changes(pages: DataFrame) -> DataFrame:
    """Return the tracks added to or removed from a playlist between consecutive complete polls.

    Each poll is compared with both the previous and the next one. Grouping by poll pair and track finds the
    tracks present on only one side, so a whole playlist never has to be collected in a single task.
    """
    valid_pages = feed.parse_valid_pages(pages, "track.uri")
    deduplicated = materialize(
        feed.deduplicate_pages(
            valid_pages.selectExpr(
                *feed.PAGE_KEY, "page_id", "item_count", "items.track.uri AS uris"
            )
        )
    )
    poll_window = Window.partitionBy("playlist_id").orderBy("polled_at")
    polls = feed.get_complete_polls(deduplicated).withColumns(
        {
            "previous": lag("polled_at").over(poll_window),
            "next": lead("polled_at").over(poll_window),
        }
    )
    comparison_rows = (
        skew_join(deduplicated, polls, feed.POLL_KEY)
        .selectExpr(
            "playlist_id",
            "uris",
            "stack(2, previous, polled_at, true, polled_at, next, false) AS (earlier, later, in_later)",
        )
        .withColumn("track_uri", explode("uris"))
        .dropna(subset=["earlier", "later", "track_uri"])
    )
    return (
        comparison_rows.groupBy("playlist_id", "earlier", "later", "track_uri")
        .agg(expr("any(in_later) AS is_there"), expr("any(NOT in_later) AS was_there"))
        .filter("is_there != was_there")
        .selectExpr(
            "playlist_id",
            "later AS polled_at",
            "track_uri",
            "IF(is_there, 'added', 'removed') AS change_type",
            "earlier AS previous_polled_at",
        )
    )


def compute_label_presence(pages: DataFrame, album_lookups: DataFrame) -> DataFrame:
    """Count tracks and playlists per poll time and label, using lookups fetched before the end of that hour."""
    observations = feed.extract_track_observations(pages, "track.album.id").selectExpr(
        *feed.POLL_KEY, "track_uri", "track.album.id AS album_id"
    )
    hour_end = expr("timestamp_micros(unix_micros(polled_at) + 3600 * 1000000L)")
    items = materialize(observations).withColumn("cutoff", hour_end)
    lookups = album_lookups.selectExpr(
        "album_id",
        "fetched_at AS event_time",
        "struct(fetched_at, lookup_id, label) AS event",
    )
    labels = as_of_join(
        items.select("album_id", "cutoff").distinct(), lookups, "album_id"
    )
    return (
        skew_join(
            items,
            labels.select("album_id", "cutoff", "event.label"),
            ["album_id", "cutoff"],
        )
        .groupBy("polled_at", "label")
        .agg(
            count_distinct("track_uri").alias("track_count"),
            count_distinct("playlist_id").alias("playlist_count"),
        )
    )
