"""Jobs that load the raw feeds."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trackmart.feeds import enrichment, exports, flatten, loads, retention
from trackmart.session import run_concurrently
from trackmart.sources import folders
from trackmart.sources.inputs import read_validated_tracks, read_input, read_lookups
from trackmart.sources.legacy_calendar import to_hybrid_epoch_day, write_legacy_parquet
from trackmart.sources.warehouse import Warehouse

_HOUR_FORMAT = "%Y-%m-%dT%H"


def historic_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_name: str = "historic_tracks",
) -> DataFrame:
    """Overwrite the historic table with cleaned, typed and deduplicated rows from the CSV exports."""
    warehouse = Warehouse(spark, output_dir)
    return warehouse.table(table_name).replace(
        _stage_exports(data_dir, warehouse, table_name)
    )


def live_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_name: str = "live_tracks",
    page_table: str | None = None,
) -> DataFrame:
    """Overwrite the live table with each playlist's latest complete poll, enriched with genres and labels.

    Pages are read from the warehouse's `page_table` (such as `page_log`) if given, otherwise from the data folder.
    """
    warehouse = Warehouse(spark, output_dir)
    return warehouse.table(table_name).replace(
        _stage_pages(data_dir, warehouse, table_name, page_table)
    )


def historic_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new playlist entries from the exports to the historic table and return the appended rows."""
    warehouse = Warehouse(spark, output_dir)
    target, source = run_concurrently(
        spark,
        lambda: warehouse.seeded_table("historic_tracks", data_dir),
        lambda: _stage_exports(data_dir, warehouse, "historic_tracks"),
    )
    return loads.append_new_entries(target, source)


def live_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest polls into the live table, retaining entries that were removed from their playlists."""
    warehouse = Warehouse(spark, output_dir)
    target, source = run_concurrently(
        spark,
        lambda: warehouse.seeded_table("live_tracks", data_dir),
        lambda: _stage_pages(data_dir, warehouse, "live_tracks"),
    )
    return loads.upsert_entries(target, source)


def page_item_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hour: str | None = None,
) -> DataFrame:
    """Archive the items of all polls by hour. Given an `hour` like 2025-04-30T18, redo only that one."""
    archive = Warehouse(spark, output_dir).hourly_table(
        "page_items", flatten.ARCHIVED_ITEM_SCHEMA, "polled_at"
    )
    pages = read_input(spark, data_dir, "playlist_pages")
    if hour is None:
        archive.replace_hours(flatten.archived_items(pages))
    else:
        start = datetime.strptime(hour, _HOUR_FORMAT).replace(tzinfo=UTC)
        in_hour = (col("polled_at") >= start) & (
            col("polled_at") < start + timedelta(hours=1)
        )
        archive.replace_hours(
            flatten.archived_items(pages.filter(in_hour)),
            emptied=[start.strftime(_HOUR_FORMAT)],
        )
    return archive.read()


def strip_stray_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the export lines in order with stray double quotes removed, for tools that cannot parse them."""
    lines = read_input(spark, data_dir, "export_lines")
    output_path = Warehouse(spark, output_dir).path("staged", "stripped_exports")
    folders.write_text(
        exports.strip_line_quotes(lines.orderBy("file_name", "line_no")).select(
            "stripped_text"
        ),
        output_path,
    )
    return exports.strip_line_quotes(lines)


def historic_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the historic table's blank genres, labels and copyrights from the latest lookups."""
    target = Warehouse(spark, output_dir).seeded_table("historic_tracks", data_dir)
    return enrichment.enrich(target, *read_lookups(spark, data_dir))


def page_log_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Move obsolete pages from the page log to its archive and report where each page is stored."""
    warehouse = Warehouse(spark, output_dir)
    page_log = warehouse.seeded_table("page_log", data_dir, "playlist_pages")
    return retention.archive_obsolete_pages(page_log, warehouse.table("page_archive"))


def legacy_calendar_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    historic_table: str = "historic_tracks",
) -> DataFrame:
    """Export the historic table for Parquet readers that use the hybrid Julian/Gregorian calendar, and read it back."""
    output_path = Warehouse(spark, output_dir).path("staged", "legacy_calendar")
    exported = write_legacy_parquet(
        read_validated_tracks(spark, data_dir, historic_table), output_path
    )
    return exported.withColumn(
        "stored_release_day", to_hybrid_epoch_day(col("release_date"))
    )


def _stage_exports(data_dir: str, warehouse: Warehouse, table_name: str) -> DataFrame:
    return loads.stage_exports(
        read_input(warehouse.spark, data_dir, "export_lines"), warehouse, table_name
    )


def _stage_pages(
    data_dir: str, warehouse: Warehouse, table_name: str, page_table: str | None = None
) -> DataFrame:
    spark = warehouse.spark
    pages = (
        warehouse.table(page_table).read()
        if page_table
        else read_input(spark, data_dir, "playlist_pages")
    )
    return loads.stage_pages(
        pages, *read_lookups(spark, data_dir), warehouse, table_name
    )
