"""Read-only reporting jobs for the catalog."""

from pyspark.sql import DataFrame, SparkSession

from trackmart.analytics import (
    albums,
    artists,
    curators,
    families,
    genres,
    playlists,
    sessions,
    tracks,
)
from trackmart.sources.inputs import read_all_tracks, read_input


def top_tracks_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 most popular tracks in each genre."""
    return genres.get_top_tracks(read_all_tracks(spark, data_dir))


def top_artists_per_genre_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 artists with the most tracks in each genre and release decade."""
    return genres.get_top_artists_by_decade(read_all_tracks(spark, data_dir))


def genre_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the year-over-year trend in each genre's share of releases."""
    return genres.compute_share_trend(read_all_tracks(spark, data_dir))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which genres co-occur on tracks and the lift of each pair."""
    return genres.compute_cooccurrence(read_all_tracks(spark, data_dir))


def label_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure record label concentration in each genre."""
    return genres.label_concentration(read_all_tracks(spark, data_dir))


def popularity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each track by popularity within its release year so that old and new tracks are comparable."""
    return tracks.popularity_percentiles(read_all_tracks(spark, data_dir))


def catalog_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard totals for every combination of feed, release decade and explicit flag."""
    return tracks.cube(read_all_tracks(spark, data_dir))


def age_at_addition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly statistics on how old tracks were when curators added them."""
    return tracks.age_at_addition(read_all_tracks(spark, data_dir))


def track_addition_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each track's additions in the last four weeks with the previous four to identify trends."""
    return tracks.compute_addition_trend(read_all_tracks(spark, data_dir))


def popularity_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 largest popularity increases and decreases for each hour."""
    return tracks.popularity_movers(read_input(spark, data_dir, "playlist_pages"))


def artist_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each artist's track counts, active years, longest release gap and collaborator count."""
    return artists.summarize_careers(read_all_tracks(spark, data_dir))


def artist_label_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the releases where lead artists changed labels."""
    return artists.find_label_changes(read_all_tracks(spark, data_dir))


def top_artists_by_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 artists by recording count, deduplicating reissues and separating same-name artists by URI."""
    return artists.rank_by_recording_count(
        read_all_tracks(spark, data_dir), read_input(spark, data_dir, "artist_details")
    )


def collab_popularity_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the popularity of each artist's collaborations and solo tracks."""
    return artists.compute_collaboration_lift(read_all_tracks(spark, data_dir))


def album_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each album's distinct tracks."""
    return albums.summarize_albums(read_all_tracks(spark, data_dir))


def copyright_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the albums of each holder named in the copyright notices."""
    return albums.copyright_holders(read_input(spark, data_dir, "album_details"))


def curator_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each curator's activity, top genre and number of tracks they added first."""
    return curators.profiles(read_all_tracks(spark, data_dir))


def curator_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each monthly curator cohort that adds tracks in subsequent months."""
    return curators.retention(read_all_tracks(spark, data_dir))


def playlist_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each playlist's current size, duration, popularity and top genre."""
    return playlists.profiles(
        read_input(spark, data_dir, "playlist_pages"),
        read_input(spark, data_dir, "artist_details"),
    )


def genre_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up subgenres into families by name suffix, counting each track once per family."""
    return families.rollup_genre_families(read_all_tracks(spark, data_dir))


def curator_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each curator's additions to distinguish bulk imports from individually added tracks."""
    return sessions.sessionize_additions(read_all_tracks(spark, data_dir))
