"""Jobs that each rebuild one model's table and return it. Use `plans` to build several at once."""

from pyspark.sql import DataFrame, SparkSession

from trackmart.models import genres
from trackmart.models.registry import MODELS
from trackmart.sources.inputs import read_input
from trackmart.sources.warehouse import Warehouse


def combine_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the union of both track tables as the fact table that the other models read."""
    return _rebuild("combine_tracks", spark, data_dir, output_dir)


def historic_popular(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the historic rows whose popularity is above 50."""
    return _rebuild("historic_popular", spark, data_dir, output_dir)


def live_popular(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the live rows whose popularity is above 50."""
    return _rebuild("live_popular", spark, data_dir, output_dir)


def label_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the top 20 labels by track row count, with their mean popularity."""
    return _rebuild("label_activity", spark, data_dir, output_dir)


def track_age(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the track row count and mean popularity per release year."""
    return _rebuild("track_age", spark, data_dir, output_dir)


def genre_combined(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the distinct pairs of title and genre."""
    return _rebuild("genre_combined", spark, data_dir, output_dir)


def genre_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the track row count and mean popularity per genre, and return them by descending count."""
    return _rebuild("genre_summary", spark, data_dir, output_dir)


def genre_by_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the track row count and mean popularity per release year and genre."""
    return _rebuild("genre_by_year", spark, data_dir, output_dir)


def genre_artist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every track row once per combination of its genres and artists."""
    return _rebuild("genre_artist", spark, data_dir, output_dir)


def genre_artist_popularity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mean and maximum popularity per genre, artist and title."""
    return _rebuild("genre_artist_popularity", spark, data_dir, output_dir)


def artist_collab(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the count and titles of the tracks shared by each pair of artists."""
    return _rebuild("artist_collab", spark, data_dir, output_dir)


def artist_label_relationship(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each artist's tracks with their label and number of co-credited artists."""
    return _rebuild("artist_label_relationship", spark, data_dir, output_dir)


def top_artists_by_popularity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every artist's mean popularity and track count, and return them by descending popularity."""
    return _rebuild("top_artists_by_popularity", spark, data_dir, output_dir)


def top_artists_by_track_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the top 20 artists by distinct track count."""
    return _rebuild("top_artists_by_track_count", spark, data_dir, output_dir)


def track_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each historic row into one row per genre, with the genre's position in the list."""
    return genres.explode_genres(read_input(spark, data_dir, "historic_tracks"))


def _rebuild(
    model_name: str, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    stored = (
        Warehouse(spark, output_dir)
        .table(model_name)
        .replace(_rows(model_name, spark, data_dir))
    )
    return MODELS[model_name].presented(stored)


def _rows(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a model directly from the source inputs, so that only the columns it needs are read."""
    if name not in MODELS:
        return read_input(spark, data_dir, name)
    return MODELS[name].compute(
        *[_rows(source, spark, data_dir) for source in MODELS[name].inputs]
    )
