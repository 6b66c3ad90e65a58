"""Load the feeds into a warehouse by full refresh, upsert or append."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, expr, lit

from trackmart.feeds import exports, flatten
from trackmart.feeds.pages import PAGE_KEY, get_current_pages, with_items
from trackmart.operators.joins import semi_join_log, prefilter_by_keys, skew_join
from trackmart.schemas import ENTRY_KEY, TRACK_COLUMNS
from trackmart.session import run_concurrently
from trackmart.sources import folders
from trackmart.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from trackmart.sources.tables import Table
from trackmart.sources.warehouse import Warehouse

# Responses are immutable once landed and are uniquely identified by these columns.
_RESPONSE_KEY = ["page_id", *PAGE_KEY, "landed_at"]


def stage_exports(lines: DataFrame, warehouse: Warehouse, table_name: str) -> DataFrame:
    """Stage the cleaned, deduplicated records as Parquet and quarantine the rejected lines."""
    records = exports.clean_records(lines).distinct()
    rejected = exports.filter_unrepairable_lines(
        exports.classify_malformed_lines(lines)
    )
    staged, _ = run_concurrently(
        warehouse.spark,
        lambda: folders.write_parquet(records, warehouse.path("staged", table_name)),
        lambda: folders.write_parquet(
            rejected, warehouse.path("quarantine", table_name)
        ),
    )
    return staged


@scratch_scope()
def stage_pages(
    pages: DataFrame,
    artist_lookups: DataFrame,
    album_lookups: DataFrame,
    warehouse: Warehouse,
    table_name: str,
) -> DataFrame:
    """Stage each playlist's current tracks as JSON and quarantine invalid pages and items.

    Each page is summarized once, by the first run that reads it, and the summary is persisted in the warehouse.
    The summaries identify the current pages, about an hour of data, and only those are fully parsed.
    """
    summaries = _get_or_create_page_summaries(
        pages, warehouse.table(f"{table_name}_responses")
    )
    (items, metrics), _ = run_concurrently(
        warehouse.spark,
        lambda: materialize_with_metrics(
            flatten.flatten_items(
                with_items(get_current_pages(pages, summaries))
            ).distinct(),
            artists=expr("coalesce(sum(array_size(artist_ids)), 0)"),
            albums=count("album_id"),
        ),
        lambda: folders.write_parquet(
            _get_quarantine_rows(summaries), warehouse.path("quarantine", table_name)
        ),
    )
    artists = items.select(explode("artist_ids").alias("artist_id"))
    genres = flatten.build_genre_dimension(
        prefilter_by_keys(artist_lookups, artists, "artist_id", metrics["artists"])
    )
    albums = flatten.build_album_dimension(
        prefilter_by_keys(album_lookups, items, "album_id", metrics["albums"])
    )
    tracks = (
        flatten.join_dimensions(items, genres, albums).select(*TRACK_COLUMNS).distinct()
    )
    return folders.write_json_lines(tracks, warehouse.path("staged", table_name))


def _get_or_create_page_summaries(pages: DataFrame, summary_table: Table) -> DataFrame:
    """Return summaries for exactly these pages, parsing and appending only those missing from the summary table."""
    if not summary_table.exists():
        return summary_table.replace(_summarize_pages(pages))
    response_keys = pages.select(_RESPONSE_KEY)
    new_keys = skew_join(
        response_keys,
        summary_table.read().select(_RESPONSE_KEY),
        _RESPONSE_KEY,
        "left_anti",
    )
    summary_table.log(
        _summarize_pages(semi_join_log(pages, new_keys, "page_id", "polled_at"))
    )
    return skew_join(summary_table.read(), response_keys, _RESPONSE_KEY, "left_semi")


def _summarize_pages(pages: DataFrame) -> DataFrame:
    """Return each page's item count and the indexes of items with no track, plus the body if the page is invalid."""
    return with_items(pages, "track.explicit").selectExpr(
        *_RESPONSE_KEY,
        "array_size(items) AS item_count",
        "array_compact(transform(items, (item, place) -> IF(item.track IS NULL, place, NULL))) AS trackless",
        "IF(items IS NULL, body, NULL) AS body",
    )


def _get_quarantine_rows(summaries: DataFrame) -> DataFrame:
    return summaries.filter("item_count IS NULL OR size(trackless) > 0").selectExpr(
        "page_id",
        *PAGE_KEY,
        "explode_outer(trackless) AS item_index",
        "IF(item_count IS NULL, 'unreadable', 'no_track') AS reason",
        "body",
    )


def upsert_entries(target: Table, source: DataFrame) -> DataFrame:
    """Upsert the source rows into the target by entry key and return the merged table.

    The result has an extra `merge_action` column, not stored in the table, with this merge's outcome per row:
    'inserted', 'replaced' or 'kept'.
    """
    existing = target.read()
    existing_keys = _get_entry_keys(existing).withColumn(
        "merge_action", lit("replaced")
    )
    source_keys = skew_join(_get_entry_keys(source), existing_keys, ENTRY_KEY, "left")
    actions = materialize(source_keys.fillna({"merge_action": "inserted"}))
    merged = target.replace(
        skew_join(existing, actions, ENTRY_KEY, "left_anti").unionByName(source)
    )
    return skew_join(merged, actions, ENTRY_KEY, "left").fillna(
        {"merge_action": "kept"}
    )


def append_new_entries(target: Table, source: DataFrame) -> DataFrame:
    """Append and return the source rows whose entry key is not already in the target."""
    return target.append(
        skew_join(source, _get_entry_keys(target.read()), ENTRY_KEY, "left_anti")
    )


def _get_entry_keys(tracks: DataFrame) -> DataFrame:
    return tracks.select(*ENTRY_KEY).distinct()
