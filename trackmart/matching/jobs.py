"""Entity resolution and similarity jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trackmart.feeds.loads import stage_pages
from trackmart.matching.artist_names import resolve_artist_names
from trackmart.matching.genre_profiles import find_similar_artists
from trackmart.matching.labels import canonicalize_labels
from trackmart.matching.playlists import find_near_duplicate_playlists
from trackmart.matching.recordings import cluster_recordings
from trackmart.matching.related_tracks import find_related_tracks
from trackmart.matching.track_uris import recover_uris
from trackmart.sources.inputs import read_all_tracks, read_input, read_live_feed
from trackmart.sources.warehouse import Warehouse


def recording_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster track URIs that are reissues of the same recording, so that it can be counted once."""
    return cluster_recordings(read_all_tracks(spark, data_dir))


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each label variant to its most frequent spelling, so that reports group the variants together."""
    return canonicalize_labels(read_all_tracks(spark, data_dir))


def artist_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve credited names to artists, handling embedded commas, variant spellings and shared names."""
    return resolve_artist_names(
        read_all_tracks(spark, data_dir), read_input(spark, data_dir, "artist_details")
    )


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each artist's top five matches by genre similarity."""
    return find_similar_artists(read_input(spark, data_dir, "artist_details"))


def similar_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate playlists, which introduce duplicate tracks into the feed."""
    return find_near_duplicate_playlists(read_input(spark, data_dir, "playlist_pages"))


def related_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each track's top 20 related tracks by playlist co-occurrence, for playlist continuation."""
    return find_related_tracks(read_input(spark, data_dir, "playlist_pages"))


def track_uri_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match stored and newly polled rows that have a missing or local-file URI to catalog tracks."""
    polled = stage_pages(
        *read_live_feed(spark, data_dir), Warehouse(spark, output_dir), "polled_tracks"
    )
    stored = read_all_tracks(spark, data_dir).withColumnRenamed("feed", "origin")
    return recover_uris(stored.unionByName(polled.withColumn("origin", lit("polled"))))
