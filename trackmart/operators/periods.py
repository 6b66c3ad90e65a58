"""Build validity periods from observations of a changing value."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
)

from trackmart.functions.times import time_bucket
from trackmart.operators.joins import skew_join


def build_validity_periods(
    observations: DataFrame,
    key: str,
    time_column: str,
    value_column: str,
    slice_seconds: int | None = None,
) -> DataFrame:
    """Collapse each run of consecutive equal values into one validity period (gaps and islands).

    Observations must be unique on (`key`, `time_column`). The output columns are `key`, `version_no`
    (starting at 1), `value_column`, `valid_from`, `valid_to` (null for the last run) and `observations`.

    Set `slice_seconds` unless a schedule limits how often a key is observed. Runs are then detected per
    time slice and merged using one summary row per slice, so no task has to process all of a key's rows.
    """
    if slice_seconds is None:
        numbered = _number_runs(observations, [key], time_column, value_column)
    else:
        sliced = observations.withColumn(
            "slice", time_bucket(time_column, slice_seconds)
        )
        numbered = _stitch_slices(
            _number_runs(sliced, [key, "slice"], time_column, value_column),
            key,
            time_column,
            value_column,
        )
    return numbered.groupBy(
        key, col("version_no").cast("int").alias("version_no"), value_column
    ).agg(
        F.min(time_column).alias("valid_from"),
        max_by("next_time", time_column).alias("valid_to"),
        count("*").alias("observations"),
    )


def _number_runs(
    observations: DataFrame, keys: list[str], time_column: str, value_column: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(time_column)
    is_same_run = (row_number().over(window) > 1) & lag(value_column).over(
        window
    ).eqNullSafe(col(value_column))
    flagged = observations.withColumns(
        {"starts_run": ~is_same_run, "next_time": lead(time_column).over(window)}
    )
    return flagged.withColumn("version_no", count_if("starts_run").over(window))


def _stitch_slices(
    numbered: DataFrame, key: str, time_column: str, value_column: str
) -> DataFrame:
    """Offset `version_no` and fill in `next_time` so that runs continue across slice boundaries."""
    summaries = numbered.groupBy(key, "slice").agg(
        F.min(time_column).alias("first_time"),
        min_by(struct(value_column), time_column).alias("first_value"),
        max_by(struct(value_column), time_column).alias("last_value"),
        F.max("version_no").alias("runs"),
    )
    window = Window.partitionBy(key).orderBy("slice")
    is_same_run = lag("last_value").over(window).eqNullSafe(col("first_value"))
    boundaries = summaries.withColumn(
        "new_runs", col("runs") - is_same_run.cast("int")
    ).select(
        key,
        "slice",
        (F.sum("new_runs").over(window) - col("runs")).alias("earlier_runs"),
        lead("first_time").over(window).alias("next_slice_time"),
    )
    return skew_join(numbered, boundaries, [key, "slice"]).withColumns(
        {
            "version_no": col("version_no") + col("earlier_runs"),
            "next_time": coalesce("next_time", "next_slice_time"),
        }
    )
