"""Broad genre families derived from genre name suffixes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    avg,
    count,
    explode,
    expr,
    split,
    transform,
)

from trackmart.catalog import aggregate_track_facts, track_genres
from trackmart.functions.text import ascii_lower
from trackmart.operators.joins import skew_join
from trackmart.sources.scratch import materialize


def rollup_genre_families(tracks: DataFrame) -> DataFrame:
    """Return each genre's track count with its family's genre count, track count and average popularity.

    Genre names are ASCII-lowercased. A track counts once per family, even if it has several genres in that family.
    """
    genre_tags = materialize(
        track_genres(tracks.withColumn("artist_genres", ascii_lower("artist_genres")))
    )
    genres = materialize(
        _with_family(genre_tags.groupBy("genre").agg(count("*").alias("track_count")))
    )
    family_tracks = (
        skew_join(genre_tags, genres, ["genre"])
        .select("family", "track_uri")
        .distinct()
    )
    family_stats = (
        skew_join(family_tracks, aggregate_track_facts(tracks), ["track_uri"])
        .groupBy("family")
        .agg(
            count("*").alias("family_tracks"),
            avg("popularity").alias("family_popularity"),
        )
    )
    families = (
        genres.groupBy("family")
        .agg(count("*").alias("family_genres"))
        .join(family_stats, "family")
    )
    return skew_join(genres, families, ["family"]).select(
        "genre",
        "family",
        "track_count",
        "family_genres",
        "family_tracks",
        "family_popularity",
    )


def _with_family(genres: DataFrame) -> DataFrame:
    """Add `family` to distinct genres: the shortest whole-word suffix that is a genre, possibly the full name."""
    words = split("genre", " ")
    suffixes = transform(
        words, lambda _, i: array_join(F.slice(words, i + 1, array_size(words)), " ")
    )
    candidates = genres.withColumn("family", explode(suffixes))
    matches = skew_join(
        candidates, genres.selectExpr("genre AS family"), ["family"], "left_semi"
    )
    return matches.groupBy(*genres.columns).agg(
        expr("min_by(family, length(family)) AS family")
    )
