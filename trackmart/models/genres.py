"""Genre models. A null genre list produces no rows; an empty token is treated as the genre ''."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import split, try_divide, year

from trackmart.models.totals import aggregates_for
from trackmart.models.tracks import count_and_mean_popularity
from trackmart.operators.rows import explode_comma_list


def explode_genres(tracks: DataFrame) -> DataFrame:
    """Explode each track row into one row per genre, with the genre's position and the length of the list."""
    return (
        tracks.withColumn("listed", split("artist_genres", ","))
        .selectExpr(
            "*", "size(listed) AS genre_count", "posexplode(listed) AS (place, piece)"
        )
        .selectExpr(
            "track_uri",
            "track_name",
            "popularity",
            "place + 1 AS genre_position",
            "genre_count",
            "trim(piece) AS genre",
        )
    )


def title_genres(tracks: DataFrame) -> DataFrame:
    """Return the distinct pairs of title and non-empty genre."""
    genres = explode_comma_list(tracks, "artist_genres", "final_genre").filter(
        "final_genre != ''"
    )
    return genres.select("track_name", "final_genre").distinct()


def summary(tracks: DataFrame) -> DataFrame:
    """Return the occurrence count and mean popularity per genre."""
    return count_and_mean_popularity(
        explode_comma_list(tracks, "artist_genres", "genre"), "genre"
    )


def explode_dated_genres(tracks: DataFrame) -> DataFrame:
    """Explode each track row that has a release date into one row per `genre`, adding `release_year`."""
    dated_tracks = tracks.filter("release_date IS NOT NULL").withColumn(
        "release_year", year("release_date")
    )
    return explode_comma_list(dated_tracks, "artist_genres", "genre")


def by_year(tracks: DataFrame) -> DataFrame:
    """Return the occurrence count and mean popularity per release year and genre."""
    return count_and_mean_popularity(
        explode_dated_genres(tracks), "release_year", "genre"
    )


def with_artists(tracks: DataFrame) -> DataFrame:
    """Explode each track row into one row per combination of its genres and artists."""
    return _explode_artists_and_genres(tracks).select(
        "genre", "artist_name", "track_name", "popularity"
    )


def artist_popularity(tracks: DataFrame) -> DataFrame:
    """Return the mean and maximum popularity per genre, artist and title.

    Track rows are pre-aggregated before their lists are exploded, and genres are exploded only after the
    final shuffle.
    """
    aggregates = aggregates_for(tracks)
    title_totals = tracks.groupBy("artist_genres", "artist_names", "track_name").agg(
        aggregates.popularity_sum.alias("total"),
        aggregates.rated_rows.alias("rated"),
        aggregates.popularity_max.alias("highest"),
    )
    credits = explode_comma_list(title_totals, "artist_names", "artist_name").drop(
        "artist_names"
    )
    return (
        explode_comma_list(
            credits.repartition("artist_name", "track_name"), "artist_genres", "genre"
        )
        .groupBy("genre", "artist_name", "track_name")
        .agg(
            try_divide(F.sum("total"), F.sum("rated")).alias("genre_popularity"),
            F.max("highest").alias("track_popularity"),
        )
    )


def _explode_artists_and_genres(tracks: DataFrame) -> DataFrame:
    return explode_comma_list(
        explode_comma_list(tracks, "artist_names", "artist_name"),
        "artist_genres",
        "genre",
    )
