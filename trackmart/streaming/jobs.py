"""Streaming jobs. Each run processes the data that has arrived since the last run with the same `output_dir`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trackmart.feeds import exports
from trackmart.feeds.flatten import build_genre_dimension
from trackmart.feeds.pages import (
    aggregate_popularity_readings,
    extract_popularity_observations,
)
from trackmart.plans.derived import HourlyDerivedTable, KeyedDerivedTable, TimelineSpec
from trackmart.session import run_concurrently
from trackmart.sources.filesystem import Location
from trackmart.sources.folders import assign_line_numbers
from trackmart.sources.inputs import read_input
from trackmart.sources.scratch import materialize
from trackmart.sources.warehouse import Warehouse
from trackmart.streaming import monitors, state
from trackmart.streaming.live import LiveTableUpdater
from trackmart.streaming.runner import catch_up, read_input_stream


def stream_live_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the live table as pages arrive, using only complete polls of each playlist."""
    warehouse, pages = _open_page_stream(spark, data_dir, output_dir)
    updater = LiveTableUpdater(
        warehouse,
        read_input(spark, data_dir, "artist_details"),
        read_input(spark, data_dir, "album_details"),
    )
    catch_up(pages, "live_tracks", warehouse, updater.add)
    return updater.table.read()


def stream_historic_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming export lines, append the deduplicated records and quarantine rejected lines."""
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table("historic_tracks")
    quarantine = warehouse.table("rejected_lines")
    if (
        table.exists()
        and not Location(
            spark, warehouse.path("checkpoints", "historic_tracks")
        ).exists()
    ):
        raise ValueError(
            f"{table.path} was loaded by another job, whose records the stream would add again"
        )

    def quarantine_rejected_lines(batch: DataFrame, label: str) -> None:
        numbered_lines = (
            batch if "line_no" in batch.columns else assign_line_numbers(batch)
        )
        quarantine.log(
            exports.filter_unrepairable_lines(
                exports.classify_malformed_lines(numbered_lines)
            ),
            label,
        )

    lines = read_input_stream(data_dir, "export_lines", warehouse)
    records = state.deduplicate_stream(exports.clean_records(lines))
    run_concurrently(
        spark,
        lambda: catch_up(
            records, "historic_tracks", warehouse, partial(state.append_once, table)
        ),
        lambda: catch_up(lines, "rejected_lines", warehouse, quarantine_rejected_lines),
    )
    return table.read()


def stream_new_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append newly seen playlist entries, deduplicated across polls."""
    warehouse, pages = _open_page_stream(spark, data_dir, output_dir)
    table = warehouse.table("new_entries")
    entries = state.deduplicate_stream(state.extract_playlist_entries(pages))
    catch_up(entries, "new_entries", warehouse, partial(state.append_once, table))
    return table.read()


def stream_track_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one record per track: first and last seen times, playlist count, and latest and peak popularity."""
    warehouse, pages = _open_page_stream(spark, data_dir, output_dir)
    table = warehouse.keyed_table("track_state", "track_uri")
    catch_up(
        state.aggregate_track_placements(pages),
        "track_state",
        warehouse,
        partial(state.merge_track_records, table),
    )
    return table.read().drop("latest_popularity_at")


def stream_hourly_genres(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the count and average popularity of polled tracks per hour and genre."""
    warehouse, pages = _open_page_stream(spark, data_dir, output_dir)
    genres = materialize(
        build_genre_dimension(read_input(spark, data_dir, "artist_details"))
    )
    derive_fn = partial(monitors.hourly_genres, genres=genres)
    sink = HourlyDerivedTable(
        warehouse,
        "hourly_genres",
        monitors.HOURLY_GENRE_SCHEMA,
        "hour_start",
        derive_fn,
    )
    catch_up(
        pages,
        "hourly_genres",
        warehouse,
        lambda batch, label: sink.add(monitors.hourly_credits(batch), label),
    )
    return sink.table.read()


def stream_popular_crossings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of events where a track crosses the popularity threshold of 50 in either direction."""
    warehouse, pages = _open_page_stream(spark, data_dir, output_dir)
    timeline = TimelineSpec(
        "track_uri",
        "polled_at",
        "polled_at",
        monitors.popular_crossings,
        are_events=True,
    )
    sink = KeyedDerivedTable(warehouse, "popular_crossings", timeline)
    items = extract_popularity_observations(pages)
    catch_up(
        items,
        "popular_crossings",
        warehouse,
        lambda batch, label: sink.add(aggregate_popularity_readings(batch), label),
    )
    return sink.table.read()


def stream_poll_uptime(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each playlist's sessions of uninterrupted hourly polling. Gaps between sessions are outages."""
    warehouse, pages = _open_page_stream(spark, data_dir, output_dir)
    timeline = TimelineSpec(
        "playlist_id", "polled_at", "first_polled_at", monitors.polling_stretches
    )
    sink = KeyedDerivedTable(warehouse, "poll_uptime", timeline)
    catch_up(
        pages,
        "poll_uptime",
        warehouse,
        lambda batch, label: sink.add(monitors.page_counts(batch), label),
    )
    return sink.table.read()


def stream_lookup_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join polled albums to the lookups fetched within the following hour, regardless of arrival order."""
    warehouse = Warehouse(spark, output_dir)
    pages, lookups = run_concurrently(
        spark,
        lambda: read_input_stream(data_dir, "playlist_pages", warehouse),
        lambda: read_input_stream(data_dir, "album_details", warehouse),
    )
    sink = HourlyDerivedTable(
        warehouse,
        "lookup_matches",
        monitors.LOOKUP_MATCH_SCHEMA,
        "polled_at",
        monitors.lookup_matches,
    )
    facts = monitors.union_requests_and_lookups(pages, lookups)
    catch_up(
        facts,
        "lookup_matches",
        warehouse,
        lambda batch, label: sink.add(batch.distinct(), label),
    )
    return sink.table.read()


def _open_page_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Warehouse, DataFrame]:
    warehouse = Warehouse(spark, output_dir)
    return warehouse, read_input_stream(data_dir, "playlist_pages", warehouse)
