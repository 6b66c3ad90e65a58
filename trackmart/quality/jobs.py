"""Data quality jobs for the feeds and the track tables."""

from pyspark.sql import DataFrame, SparkSession

from trackmart.feeds.exports import (
    filter_unrepairable_lines,
    clean_csv_rows,
    classify_malformed_lines,
)
from trackmart.feeds.loads import append_new_entries
from trackmart.feeds.pages import count_page_items, summarize_polls
from trackmart.quality import exports, headers, lookups, pages, profiles, tracks
from trackmart.sources import folders
from trackmart.sources.inputs import read_all_tracks, read_input, read_live_feed
from trackmart.sources.scratch import materialize
from trackmart.sources.warehouse import Warehouse


def export_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify malformed export lines and quarantine those that cannot be repaired."""
    malformed = materialize(
        classify_malformed_lines(read_input(spark, data_dir, "export_lines"))
    )
    folders.write_parquet(
        filter_unrepairable_lines(malformed),
        Warehouse(spark, output_dir).path("quarantine", "export_lines"),
    )
    return malformed


def export_broken_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover records split across two lines, write them as CSV and report where each was split."""
    recovered = materialize(
        exports.recover_broken_records(read_input(spark, data_dir, "export_lines"))
    )
    staging_dir = Warehouse(spark, output_dir).path("staged", "recovered_records")
    folders.write_csv(exports.to_export_format(recovered), staging_dir)
    return exports.broken_record_report(recovered)


def recovered_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover split records, which regular loads reject, and append the new entries to the historic table."""
    warehouse = Warehouse(spark, output_dir)
    recovered = exports.to_export_format(
        exports.recover_broken_records(read_input(spark, data_dir, "export_lines"))
    )
    staged = folders.write_csv(recovered, warehouse.path("staged", "recovered_records"))
    return append_new_entries(
        warehouse.seeded_table("historic_tracks", data_dir),
        clean_csv_rows(staged).distinct(),
    )


def export_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that are empty, are unparseable or need cleaning, per export file and typed field."""
    return exports.field_quality(read_input(spark, data_dir, "export_lines"))


def export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export files whose headers differ from the expected column names or order."""
    return exports.header_report(read_input(spark, data_dir, "export_lines"))


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export header for missing, misplaced and extra columns, and count the lines in its section."""
    return headers.validate_headers(read_input(spark, data_dir, "export_lines"))


def page_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine unparseable pages, including their bodies, and items missing a track or a required ID."""
    errors = pages.find_page_errors(read_input(spark, data_dir, "playlist_pages"))
    quarantine_dir = Warehouse(spark, output_dir).path("quarantine", "playlist_pages")
    return folders.write_parquet(errors, quarantine_dir).drop("body")


def poll_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each poll's response and item counts and whether its pagination completed."""
    return summarize_polls(
        count_page_items(read_input(spark, data_dir, "playlist_pages"))
    )


def page_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the track fields observed in the feed with the declared schema."""
    return pages.profile_track_fields(read_input(spark, data_dir, "playlist_pages"))


def lookup_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct artists and albums that still need a lookup."""
    return lookups.find_missing_lookups(*read_live_feed(spark, data_dir))


def stale_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List polled artists and albums whose details are at least 30 days old and due for a refresh."""
    return lookups.find_stale_lookups(*read_live_feed(spark, data_dir))


def catalog_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run eight data quality checks on both track tables, then store and count the failing rows."""
    all_tracks = read_all_tracks(spark, data_dir)
    failures = (
        Warehouse(spark, output_dir)
        .table("failing_rows")
        .replace(tracks.failing_rows(all_tracks))
    )
    return tracks.summarize_checks(all_tracks, failures)


def artist_list_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credit lists with mismatched name and URI counts, which the models would split incorrectly."""
    return tracks.credit_list_mismatches(read_all_tracks(spark, data_dir))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the live and historic tables, reporting overlap and mismatches per track."""
    return tracks.reconcile_feeds(read_all_tracks(spark, data_dir))


def album_tracklist_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discs with missing track numbers or with multiple tracks sharing a track number."""
    return tracks.tracklist_gaps(read_all_tracks(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the text columns of both track tables: missing and distinct counts and the most frequent value."""
    return profiles.profile_text_columns(read_all_tracks(spark, data_dir))


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the live and historic tables in popularity, duration, decade and lineup size."""
    return profiles.measure_drift(read_all_tracks(spark, data_dir))
