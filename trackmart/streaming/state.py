"""Stateful streaming deduplication and aggregation of playlist entries and track records, using Spark's state store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, expr

from trackmart.feeds.pages import extract_track_observations
from trackmart.functions.times import iso_instant
from trackmart.session import bind_to_session
from trackmart.sources.tables import KeyedTable, Table


def aggregate_with_new_flag(
    stream: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by `keys`, adding an `is_new` column that is true in the batch where a group first appears.

    Spark assigns each batch one timestamp and reuses it on retry, so a group is new if and only if
    all its rows have the same batch timestamp.
    """
    is_new = expr("min(batch_time) = max(batch_time) AS is_new")
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(is_new, *aggregates)
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears.

    A streaming `dropDuplicates` would send all duplicates of a row to one task. An aggregation combines them
    before the shuffle.
    """
    return (
        aggregate_with_new_flag(stream, stream.columns).filter("is_new").drop("is_new")
    )


def append_once(table: Table, batch: DataFrame, label: str) -> None:
    """Append a batch from a stateful stream, unless an interrupted run already committed it to the table."""
    if not _consume_if_already_committed(table, batch, label):
        table.log(batch, label)


def extract_playlist_entries(pages: DataFrame) -> DataFrame:
    """Return the playlist, track, curator and time added for every item with a track URI."""
    return extract_track_observations(pages, "added_by", "added_at").select(
        "playlist_id",
        "track_uri",
        col("added_by.id").alias("added_by"),
        iso_instant(col("added_at")).alias("added_at"),
    )


def aggregate_track_placements(pages: DataFrame) -> DataFrame:
    """Compute running aggregates per track and playlist, so that no state value grows with a track's playlist count."""
    return aggregate_with_new_flag(
        extract_track_observations(pages, "track.popularity"),
        ["track_uri", "playlist_id"],
        expr("min(polled_at) AS first_seen"),
        expr("max(polled_at) AS last_seen"),
        expr(
            "max(IF(track.popularity IS NULL, NULL, struct(polled_at, track.popularity))) AS latest"
        ),
        expr(
            """max(IF(track.popularity IS NULL, NULL,
                      struct(track.popularity, -unix_micros(polled_at) AS earliness, polled_at))) AS peak"""
        ),
    )


def merge_track_records(table: KeyedTable, placements: DataFrame, label: str) -> None:
    """Upsert a batch of updates from `aggregate_track_placements` into the track table, exactly once.

    The merge runs in the table's session. A stateful stream's session disables adaptive query execution and ignores
    the rebalance hint, so each task would write a file to every bucket, which later batches must read and rewrite.
    """
    if _consume_if_already_committed(table, placements, label):
        return
    records = placements.selectExpr(
        "track_uri",
        "first_seen",
        "last_seen",
        "bigint(is_new) AS playlist_count",
        "latest.popularity AS latest_popularity",
        "peak.popularity AS peak_popularity",
        "peak.polled_at AS peak_at",
        "latest.polled_at AS latest_popularity_at",
    )
    table.merge(bind_to_session(table.spark, records), _merge_track_records, label)


def _merge_track_records(records: DataFrame) -> DataFrame:
    return records.groupBy("track_uri").agg(
        expr("min(first_seen) AS first_seen"),
        expr("max(last_seen) AS last_seen"),
        expr("sum(playlist_count) AS playlist_count"),
        expr(
            "max_by(latest_popularity, struct(latest_popularity_at, latest_popularity)) AS latest_popularity"
        ),
        expr("max(peak_popularity) AS peak_popularity"),
        expr(
            "max_by(peak_at, struct(peak_popularity, -unix_micros(peak_at))) AS peak_at"
        ),
        expr("max(latest_popularity_at) AS latest_popularity_at"),
    )


def _consume_if_already_committed(table: Table, batch: DataFrame, label: str) -> bool:
    """Return whether the table already has the batch. If so, write it to the noop sink so that Spark commits its state."""
    if not table.holds(label):
        return False
    batch.write.format("noop").mode("overwrite").save()
    return True
