"""Rankings, totals and trends for tracks and playlist additions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    expr,
    trunc,
    unix_date,
    unix_micros,
    year,
)

from trackmart.catalog import (
    CHART_LENGTH,
    POPULARITY_THRESHOLD,
    filter_identified_tracks,
    aggregate_track_facts,
)
from trackmart.feeds.pages import (
    aggregate_popularity_readings,
    extract_popularity_observations,
)
from trackmart.functions.times import HOUR, decade, utc_date
from trackmart.operators.joins import skew_join
from trackmart.operators.ranking import top_per_group
from trackmart.schemas import ENTRY_KEY

TREND_WINDOW_DAYS = 28


def popularity_percentiles(tracks: DataFrame) -> DataFrame:
    """Compute each track's popularity rank and percentile within its release year.

    Ranks come from a histogram of at most 101 rows per year, which avoids sorting a year's tracks in one task.
    """
    rated_tracks = (
        aggregate_track_facts(tracks)
        .select("track_uri", "release_year", "popularity")
        .dropna()
    )
    year_window = Window.partitionBy("release_year")
    cumulative_count = F.sum("count").over(year_window.orderBy("popularity"))
    total = F.sum("count").over(year_window)
    ranks = (
        rated_tracks.groupBy("release_year", "popularity")
        .count()
        .withColumns(
            {
                "year_rank": total - cumulative_count + 1,
                "year_percentile": cumulative_count / total,
            }
        )
        .drop("count")
    )
    return skew_join(rated_tracks, ranks, ["release_year", "popularity"])


def cube(tracks: DataFrame) -> DataFrame:
    """Build a cube of totals by feed, release decade and explicit flag; 'all' marks a rolled-up dimension.

    Rows are pre-aggregated per track because the cube expands each input row into eight grouping sets.
    """
    dimensions = ["feed", "decade", "explicit_flag"]
    track_totals = (
        tracks.withColumns(
            {
                "decade": decade(year("release_date")).cast("string"),
                "explicit_flag": col("explicit").cast("string"),
            }
        )
        .fillna("unknown", dimensions)
        .groupBy(*dimensions, "track_uri")
        .agg(
            expr("count(*) AS additions"),
            expr(f"count_if(popularity > {POPULARITY_THRESHOLD}) AS popular"),
            expr("count(popularity) AS rated"),
            expr("sum(popularity) AS total"),
        )
    )
    return (
        track_totals.cube(*dimensions)
        .agg(
            expr("sum(additions) AS row_count"),
            expr("count(DISTINCT track_uri) AS track_count"),
            expr("sum(popular) AS popular_rows"),
            expr("try_divide(sum(total), sum(rated)) AS avg_popularity"),
        )
        .fillna("all", dimensions)
    )


def age_at_addition(tracks: DataFrame) -> DataFrame:
    """Compute monthly statistics on track age in days when added, using a histogram for exact quantiles."""
    added_on = utc_date("added_at")
    age_histogram = (
        tracks.dropna(subset=["added_at", "release_date"])
        .groupBy(
            trunc(added_on, "month").alias("added_month"),
            datediff(added_on, "release_date").alias("age"),
        )
        .agg(count("*").alias("of_age"))
    )
    month_window = Window.partitionBy("added_month")
    return (
        age_histogram.withColumns(
            {
                "no_older": F.sum("of_age").over(month_window.orderBy("age")),
                "in_month": F.sum("of_age").over(month_window),
            }
        )
        .groupBy("added_month")
        .agg(
            expr("sum(of_age) AS additions"),
            expr("sum(IF(age < 0, of_age, 0)) AS before_release"),
            expr("sum(age * of_age) / sum(of_age) AS avg_age_days"),
            expr("min(age) FILTER (WHERE 2 * no_older >= in_month) AS median_age_days"),
            expr(
                "min(age) FILTER (WHERE 10 * no_older >= 9 * in_month) AS p90_age_days"
            ),
        )
    )


def compute_addition_trend(tracks: DataFrame) -> DataFrame:
    """Compute rolling addition counts per track and day for the last four weeks and the previous four.

    The window runs over daily counts, so even a hot key has at most one row per day in its partition.
    """
    daily_counts = (
        filter_identified_tracks(tracks)
        .filter("added_at IS NOT NULL")
        .select(*ENTRY_KEY)
        .distinct()
        .groupBy("track_uri", utc_date("added_at").alias("added_on"))
        .agg(count("*").alias("additions"))
    )
    track_window = Window.partitionBy("track_uri").orderBy(unix_date("added_on"))
    last_period_total = F.sum("additions").over(
        track_window.rangeBetween(1 - TREND_WINDOW_DAYS, 0)
    )
    two_period_total = F.sum("additions").over(
        track_window.rangeBetween(1 - 2 * TREND_WINDOW_DAYS, 0)
    )
    return daily_counts.withColumns(
        {
            "last_28_days": last_period_total,
            "previous_28_days": two_period_total - last_period_total,
        }
    )


def popularity_movers(pages: DataFrame) -> DataFrame:
    """Rank the largest popularity gains and drops per poll time, relative to the reading exactly one hour earlier."""
    offset_micros = -HOUR * 1_000_000
    track_window = Window.partitionBy("track_uri").orderBy(unix_micros("polled_at"))
    changes = (
        aggregate_popularity_readings(extract_popularity_observations(pages))
        .withColumn(
            "previous_popularity",
            F.max("popularity").over(
                track_window.rangeBetween(offset_micros, offset_micros)
            ),
        )
        .filter("popularity != previous_popularity")
        .selectExpr(
            "*",
            "IF(popularity > previous_popularity, 'up', 'down') AS direction",
            "abs(bigint(popularity) - previous_popularity) AS distance",
        )
    )
    order_by = [desc("distance"), "track_uri"]
    chart = top_per_group(
        changes, ["polled_at", "direction"], order_by, CHART_LENGTH, "chart_position"
    )
    return chart.select(
        "polled_at",
        "direction",
        "chart_position",
        "track_uri",
        "previous_popularity",
        "popularity",
    )
