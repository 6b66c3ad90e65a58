"""Column profiling and distribution drift for the live and historic track tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, ln, when, year
from pyspark.sql.types import StringType

from trackmart.catalog import valid_popularity
from trackmart.functions.lists import piece_count
from trackmart.functions.numbers import finite_or_null
from trackmart.functions.times import decade
from trackmart.schemas import TRACK

# Added to every bucket's row count so that a bucket missing from one feed has a finite contribution.
SMOOTHING_PSEUDOCOUNT = 0.5


def profile_text_columns(tracks: DataFrame) -> DataFrame:
    """Compute missing and distinct counts, maximum length and the most frequent value per feed and text column.

    The most frequent value and its row count help identify hot keys before they cause skew in a job.
    """
    text_columns = [field.name for field in TRACK if field.dataType == StringType()]
    return (
        tracks.unpivot("feed", text_columns, "column_name", "value")
        .groupBy("feed", "column_name", "value")
        .agg(F.count("*").alias("copies"))
        .groupBy("feed", "column_name")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(IF(value IS NULL, copies, 0)) AS null_count"),
            expr("sum(IF(trim(value) = '', copies, 0)) AS blank_count"),
            expr("count(value) AS distinct_count"),
            expr("max(length(value)) AS max_length"),
            expr(
                "min_by(value, struct(-copies, value)) FILTER (WHERE value IS NOT NULL) AS top_value"
            ),
            expr("max(IF(value IS NULL, 0, copies)) AS top_count"),
        )
    )


def measure_drift(tracks: DataFrame) -> DataFrame:
    """Count each feed's rows per `measure` and `bucket`, and compute each measure's population stability index.

    The index is the sum of `contribution` over the buckets. By convention, a value below 0.1 indicates no drift
    and one above 0.25 significant drift. Buckets are labeled by their lower bound and span ten popularity points,
    one minute, one decade or one lineup size. Rows with a missing or invalid value go in the null bucket.
    """
    minutes = finite_or_null(col("duration_min"))
    buckets = {
        "popularity": floor(valid_popularity() / 10) * 10,
        "duration_min": when(minutes >= 0, minutes),
        "release_decade": decade(year("release_date")),
        "lineup_size": piece_count("artist_names"),
        "explicit": col("explicit"),
    }
    counts = (
        tracks.withColumns(
            {measure: bucket.try_cast("int") for measure, bucket in buckets.items()}
        )
        .unpivot("feed", list(buckets), "measure", "bucket")
        .groupBy("measure", "bucket")
        .agg(
            expr("count_if(feed = 'live') AS live_rows"),
            expr("count_if(feed = 'historic') AS historic_rows"),
        )
    )
    measure_window = Window.partitionBy("measure")
    smoothed_counts = [
        col(column) + SMOOTHING_PSEUDOCOUNT for column in ("live_rows", "historic_rows")
    ]
    live_share, historic_share = (
        count / F.sum(count).over(measure_window) for count in smoothed_counts
    )
    contributions = counts.withColumn(
        "contribution", (live_share - historic_share) * ln(live_share / historic_share)
    )
    return contributions.withColumn(
        "stability_index", F.sum("contribution").over(measure_window)
    )
