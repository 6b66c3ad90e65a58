"""Approximate aggregation jobs."""

from pyspark.sql import DataFrame, SparkSession

from trackmart.sketches import estimates
from trackmart.sources.inputs import read_all_tracks
from trackmart.sources.warehouse import Warehouse


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct track, album and curator counts per genre to within 5%."""
    return estimates.estimate_genre_reach(read_all_tracks(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of track duration per genre."""
    return estimates.estimate_duration_quantiles(read_all_tracks(spark, data_dir))


def approx_additions_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store monthly track and curator sketches and roll them up into monthly, yearly and overall estimates."""
    sketches = estimates.monthly_sketches(read_all_tracks(spark, data_dir))
    return estimates.roll_up_sketches(
        Warehouse(spark, output_dir).table("monthly_sketches").replace(sketches)
    )


def approx_heavy_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the artists with at least 0.2% of all credits, without counting every artist."""
    return estimates.find_heavy_hitter_artists(read_all_tracks(spark, data_dir))
