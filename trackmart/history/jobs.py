"""Jobs that maintain master records, dimensions and history tables.

The merge jobs process their input in `batches`, in arrival order, and commit after each. They merge
incrementally into the existing tables in `output_dir`, so a later run needs only the new rows.
"""

from pyspark.sql import DataFrame, SparkSession

from trackmart.history import albums, artists, polls, tracks
from trackmart.operators.batches import split_by_arrival
from trackmart.sources.inputs import read_all_tracks, read_input
from trackmart.sources.warehouse import Warehouse


def track_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one master record per track, preferring live and recent values for each field."""
    records = tracks.build_master_records(read_all_tracks(spark, data_dir))
    return Warehouse(spark, output_dir).table("track_master").replace(records)


def track_artist_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the track-to-artist bridge table, keyed by URI because names may contain commas and are not unique."""
    bridge = tracks.build_artist_bridge(
        read_all_tracks(spark, data_dir), read_input(spark, data_dir, "artist_details")
    )
    return Warehouse(spark, output_dir).table("track_artist_bridge").replace(bridge)


def artist_dimension_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the artist lookups into a dimension table with one current row per artist."""
    dimension = Warehouse(spark, output_dir).keyed_table(
        "artist_dimension", "artist_id"
    )
    for lookups in split_by_arrival(
        read_input(spark, data_dir, "artist_details"), "lookup_id", batches
    ):
        merged = artists.merge_into_dimension(dimension, lookups)
    return merged


def artist_genre_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge the artist lookups into an SCD Type 2 history of each artist's genres."""
    warehouse = Warehouse(spark, output_dir)
    for lookups in split_by_arrival(
        read_input(spark, data_dir, "artist_details"), "lookup_id", batches
    ):
        merged = artists.merge_into_genre_history(warehouse, lookups)
    return merged


def popularity_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge the polled pages into an SCD Type 2 history of each track's popularity."""
    warehouse = Warehouse(spark, output_dir)
    for pages in split_by_arrival(
        read_input(spark, data_dir, "playlist_pages"), "page_id", batches
    ):
        merged = polls.merge_into_popularity_history(warehouse, pages)
    return merged


def playlist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tracks added to and removed from playlists, comparing complete polls only."""
    return polls.playlist_changes(read_input(spark, data_dir, "playlist_pages"))


def label_presence_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each label's tracks and playlists per hour, using only album details known at the time."""
    return polls.compute_label_presence(
        read_input(spark, data_dir, "playlist_pages"),
        read_input(spark, data_dir, "album_details"),
    )


def album_label_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count album transfers between labels, detected from successive lookups."""
    return albums.count_label_transfers(read_input(spark, data_dir, "album_details"))
