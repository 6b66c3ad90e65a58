"""Profiles of the curators who add tracks to playlists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, months_between, trunc

from trackmart.catalog import filter_identified_tracks, track_genres
from trackmart.functions.times import utc_date
from trackmart.operators.joins import skew_join
from trackmart.operators.ranking import most_frequent


def profiles(tracks: DataFrame) -> DataFrame:
    """Return each curator's track count, top genre and number of tracks they added first (including ties)."""
    identified_tracks = filter_identified_tracks(tracks)
    curator_tracks = (
        identified_tracks.filter("added_by IS NOT NULL")
        .groupBy("added_by", "track_uri")
        .agg(F.min("added_at").alias("first_at"), F.max("added_at").alias("last_at"))
    )
    first_additions = identified_tracks.groupBy("track_uri").agg(
        F.min("added_at").alias("discovered_at")
    )
    activity = (
        skew_join(curator_tracks, first_additions, ["track_uri"])
        .groupBy("added_by")
        .agg(
            expr("count(*) AS track_count"),
            expr("count_if(first_at = discovered_at) AS first_finds"),
            expr("max(last_at) AS last_added_at"),
        )
    )
    top_genres = most_frequent(
        skew_join(curator_tracks, track_genres(tracks), ["track_uri"]),
        ["added_by"],
        "genre",
    )
    return activity.join(top_genres, "added_by", "left").selectExpr(
        "added_by",
        "track_count",
        "genre AS top_genre",
        "coalesce(occurrences, 0) AS top_genre_tracks",
        "first_finds",
        "last_added_at",
    )


def retention(tracks: DataFrame) -> DataFrame:
    """Compute monthly curator retention by cohort (month of first addition), omitting months with no activity."""
    active_months = (
        tracks.dropna(subset=["added_by", "added_at"])
        .select("added_by", trunc(utc_date("added_at"), "month").alias("month"))
        .distinct()
    )
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("added_by"))
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_later"),
        )
        .agg(count("*").alias("active_curators"))
        .withColumn(
            "cohort_size",
            F.max("active_curators").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", expr("active_curators / cohort_size"))
    )
