"""Join helpers that handle key skew and avoid shuffling large log tables."""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    timestamp_seconds,
    xxhash64,
)

from trackmart.functions.times import HOUR, time_bucket
from trackmart.operators.partitions import spread
from trackmart.sources.scratch import materialize, materialize_with_metrics

# Broadcasting this many 64-bit IDs takes about 100 MB.
MAX_BROADCAST_IDS = 2_000_000


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe inner, left, semi or anti join on `keys` that lets Spark split skewed partitions.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from the
    join's own shuffles and no downstream step relies on the join's partitioning. An input that was just
    grouped by the join key, as dimensions often are, silently disables this optimization. A null-safe
    comparison partitions by different expressions than any grouping, which guarantees both conditions.
    Pass the skewed side as `left`. Spark can still broadcast a side that turns out to be small.
    """
    right_key_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(
            f"`{key}` <=> `{alias}`" for key, alias in right_key_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_key_aliases), condition, how).drop(
        *right_key_aliases.values()
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, max_hot_keys: int
) -> DataFrame:
    """Left join to a `lookup` that is unique on `key`, keeping task size stable as both sides grow.

    A key is hot if it accounts for at least 1 / `max_hot_keys` of the rows in `df`. Only the lookup rows
    for hot keys are broadcast. The rest use a shuffle hash join, with the lookup as the build side and
    the partition count derived from the row counts.
    Null keys never match. Both inputs are read several times, so they should be materialized.
    """
    row_count = df.count()
    max_rows = max(row_count, lookup.count())
    hot_key_counts = (
        df.groupBy(key).count().filter(col("count") * max_hot_keys >= row_count)
    )
    hot_keys = broadcast(materialize(hot_key_counts.select(key)))
    hot_rows, hot_lookup = (
        side.join(hot_keys, key, "left_semi") for side in (df, lookup)
    )
    cold_rows, cold_lookup = (
        spread(side.join(hot_keys, key, "left_anti"), max_rows, key)
        for side in (df, lookup)
    )
    cold_joined = cold_rows.join(cold_lookup.hint("shuffle_hash"), key, "left")
    return hot_rows.join(broadcast(hot_lookup), key, "left").unionByName(cold_joined)


def prefilter_by_keys(
    log_df: DataFrame,
    keys_df: DataFrame,
    key: str,
    key_count: int,
    max_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Return a superset of the log rows whose `key` is in `keys_df`, without a shuffle.

    Key hashes are broadcast if `key_count` is at most `max_ids`. Otherwise the log is returned unchanged
    and filtering is left to the downstream join.
    """
    if key_count > max_ids:
        return log_df
    key_hashes = keys_df.filter(col(key).isNotNull()).select(
        xxhash64(key).alias("_wanted")
    )
    return log_df.join(
        broadcast(key_hashes), xxhash64(key) == col("_wanted"), "left_semi"
    )


def semi_join_log(
    log_df: DataFrame,
    keys_df: DataFrame,
    key: str,
    time_column: str,
    max_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Semi join a large, wide log table on an integer `key`, optimized for mostly recent matches.

    Both inputs must have `key` and its `time_column`. Up to `max_ids` of the oldest IDs in `keys_df` are
    broadcast, so only the later hours are shuffled, regardless of how much history the log holds.
    """

    def is_at_or_after(hour: int) -> Column:
        return col(time_column) >= timestamp_seconds(lit(hour * HOUR))

    ids, metrics = materialize_with_metrics(
        keys_df.select(key, time_bucket(time_column, HOUR).alias("hour")),
        ids=count("*"),
        first_hour=F.min("hour"),
    )
    if not metrics["ids"]:
        return log_df.limit(0)
    log_df = log_df.filter(is_at_or_after(metrics["first_hour"]))
    if metrics["ids"] <= max_ids:
        return log_df.join(broadcast(ids), key, "left_semi")
    hours, counts = zip(*sorted(ids.groupBy("hour").count().collect()))
    cutoff = hours[bisect_right(list(accumulate(counts)), max_ids)]
    older = log_df.filter(~is_at_or_after(cutoff)).join(
        broadcast(ids.filter(col("hour") < cutoff)), key, "left_semi"
    )
    return older.unionByName(
        log_df.filter(is_at_or_after(cutoff)).join(ids, key, "left_semi")
    )


def as_of_join(
    probes: DataFrame, events: DataFrame, key: str, slice_seconds: int = HOUR
) -> DataFrame:
    """For each probe (`key`, `cutoff`), return the key's latest `event` strictly before the cutoff.

    `events` has the columns `key`, `event_time` and `event`, a struct that sorts by time first. Probes
    must be distinct. Probes with no earlier event get a null `event`.

    Events are pre-aggregated to one per key and time slice, so the running maximum processes one row per
    slice and per cutoff, even for hot keys. Individual events are needed only when a cutoff falls inside
    a slice, and then only from that slice.
    """
    events = events.withColumn("slice", time_bucket("event_time", slice_seconds))
    probes = probes.select(
        key, "cutoff", time_bucket("cutoff", slice_seconds).alias("slice")
    )

    latest_per_slice = events.groupBy(key, (col("slice") + 1).alias("slice")).agg(
        F.max("event").alias("event")
    )
    prior_slice_matches = (
        probes.unionByName(latest_per_slice, allowMissingColumns=True)
        .select(
            key,
            "cutoff",
            F.max("event")
            .over(Window.partitionBy(key).orderBy("slice"))
            .alias("event"),
        )
        .filter("cutoff IS NOT NULL")
    )
    mid_slice_probes = probes.filter(
        f"cutoff > timestamp_seconds(slice * {slice_seconds})"
    )
    same_slice_matches = (
        skew_join(events, mid_slice_probes, [key, "slice"])
        .filter("event_time < cutoff")
        .select(key, "cutoff", "event")
    )
    candidates = prior_slice_matches.unionByName(same_slice_matches)
    return candidates.groupBy(key, "cutoff").agg(F.max("event").alias("event"))
