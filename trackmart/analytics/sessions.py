"""Sessionization of curators' playlist additions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count_if, expr, lag, unix_micros

from trackmart.functions.times import MINUTE, time_bucket
from trackmart.operators.joins import skew_join
from trackmart.schemas import ENTRY_KEY
from trackmart.sources.scratch import materialize

SESSION_GAP_SECONDS = 30 * MINUTE


def sessionize_additions(
    tracks: DataFrame, max_gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per curator session, starting a new session after a gap longer than `max_gap_seconds`.

    Entries are deduplicated, and those with a null key column are dropped. They are then grouped into time
    buckets of `max_gap_seconds`, so a bucket never spans two sessions. Sessions are numbered over one row per
    bucket, which bounds each curator's window partition by time span rather than by number of additions.
    """
    additions = (
        tracks.select(*ENTRY_KEY)
        .dropna()
        .distinct()
        .withColumn("slice", time_bucket("added_at", max_gap_seconds))
    )
    curator_window = Window.partitionBy("added_by").orderBy("slice")
    gap_micros = unix_micros("started_at") - lag(unix_micros("ended_at")).over(
        curator_window
    )
    buckets = materialize(
        additions.groupBy("added_by", "slice", "added_at")
        .count()
        .groupBy("added_by", "slice")
        .agg(
            expr("min(added_at) AS started_at"),
            expr("max(added_at) AS ended_at"),
            expr("max(count) AS largest_batch"),
        )
        .withColumn(
            "starts_session",
            gap_micros.isNull() | (gap_micros > max_gap_seconds * 1_000_000),
        )
        .withColumn("session_no", count_if("starts_session").over(curator_window))
    )
    return (
        skew_join(additions, buckets, ["added_by", "slice"])
        .groupBy("added_by", "session_no")
        .agg(
            expr("min(added_at) AS started_at"),
            expr("max(added_at) AS ended_at"),
            expr("count(*) AS additions"),
            expr("count(DISTINCT track_uri) AS track_count"),
            expr("max(largest_batch) AS largest_batch"),
        )
    )
