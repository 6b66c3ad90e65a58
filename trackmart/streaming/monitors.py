"""Transformations for streaming results that are recomputed when late data arrives.

Each result has two steps for `plans.derived`: one reduces a batch to facts, and the other derives
the result from all facts for the affected keys or hours.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    explode_outer,
    expr,
    lag,
    session_window,
    timestamp_seconds,
)

from trackmart.catalog import POPULARITY_THRESHOLD
from trackmart.feeds import pages as feed
from trackmart.functions.times import HOUR, time_bucket
from trackmart.operators.joins import skew_join

HOURLY_GENRE_SCHEMA = (
    "hour_start timestamp, genre string, track_count bigint, avg_popularity double"
)
LOOKUP_MATCH_SCHEMA = "polled_at timestamp, album_id string, lookup_id bigint, fetched_at timestamp, label string"

_HOUR_MICROS = HOUR * 1_000_000


def hourly_credits(pages: DataFrame) -> DataFrame:
    """Return the maximum popularity per hour, track and artist. `artist_id` is null for items with no artists."""
    return (
        feed.extract_track_observations(pages, "track.popularity", "track.artists.id")
        .withColumn("artist_id", explode_outer("track.artists.id"))
        .groupBy(
            time_bucket("polled_at", HOUR).alias("hour_number"),
            "track_uri",
            "artist_id",
        )
        .agg(F.max("track.popularity").alias("popularity"))
    )


def hourly_genres(credits: DataFrame, genres: DataFrame) -> DataFrame:
    """Return the distinct track count and average popularity per hour and genre."""
    max_popularity = F.max("popularity").over(
        Window.partitionBy("track_uri", "hour_number")
    )
    return (
        skew_join(
            credits.withColumn("popularity", max_popularity), genres, ["artist_id"]
        )
        .drop("artist_id")
        .distinct()
        .groupBy(
            timestamp_seconds(col("hour_number") * HOUR).alias("hour_start"), "genre"
        )
        .agg(count("*").alias("track_count"), avg("popularity").alias("avg_popularity"))
    )


def popular_crossings(sightings: DataFrame) -> DataFrame:
    """Return the readings where a track has crossed the popularity threshold since its previous reading."""
    previous_popularity = lag("popularity").over(
        Window.partitionBy("track_uri").orderBy("polled_at")
    )
    return (
        feed.aggregate_popularity_readings(sightings)
        .withColumn("previous_popularity", previous_popularity)
        .filter(
            f"(popularity > {POPULARITY_THRESHOLD}) != (previous_popularity > {POPULARITY_THRESHOLD})"
        )
        .selectExpr(
            "track_uri",
            "polled_at",
            f"IF(popularity > {POPULARITY_THRESHOLD}, 'entered', 'left') AS direction",
            "previous_popularity",
            "popularity",
        )
    )


def page_counts(pages: DataFrame) -> DataFrame:
    """Count each poll's valid pages and those that arrived over an hour late. Counts are additive across batches."""
    return (
        feed.parse_valid_pages(pages, "added_at")
        .groupBy(*feed.POLL_KEY)
        .agg(
            expr("count(*) AS page_count"),
            expr(
                f"count_if(unix_micros(landed_at) - unix_micros(polled_at) > {_HOUR_MICROS}) AS late_pages"
            ),
        )
    )


def polling_stretches(counts: DataFrame) -> DataFrame:
    """Sessionize each playlist's polls, allowing a gap of at most one hour."""
    return (
        counts.groupBy(
            "playlist_id", session_window("polled_at", f"{_HOUR_MICROS} microseconds")
        )
        .agg(
            expr("min(polled_at) AS first_polled_at"),
            expr("max(polled_at) AS last_polled_at"),
            expr("count(DISTINCT polled_at) AS polls"),
            expr("sum(page_count) AS page_count"),
            expr("sum(late_pages) AS late_pages"),
        )
        .drop("session_window")
    )


def union_requests_and_lookups(pages: DataFrame, album_lookups: DataFrame) -> DataFrame:
    """Union both streams. Each lookup is emitted for its own hour and the previous one, as it can match either.

    A stream-stream outer join would require watermarks, which drop late rows and hold back the latest requests.
    """
    requests = (
        feed.page_items(pages, "track.album.id")
        .selectExpr("polled_at", "track.album.id AS album_id")
        .filter("album_id IS NOT NULL")
        .withColumn("hour_number", time_bucket("polled_at", HOUR))
    )
    hour = time_bucket("fetched_at", HOUR)
    lookups = album_lookups.drop("copyrights").withColumn(
        "hour_number", explode(array(hour - 1, hour))
    )
    return requests.unionByName(lookups, allowMissingColumns=True)


def lookup_matches(facts: DataFrame) -> DataFrame:
    """Left join each request to the lookups fetched within the following hour.

    An album has few requests per hour but any number of lookups. Spark can split the skewed lookup side
    of an inner join but not of an outer join, so unmatched requests are added in a second step.
    """
    join_keys = ["polled_at", "album_id"]
    requests = (
        facts.filter("lookup_id IS NULL").select(*join_keys, "hour_number").distinct()
    )
    lookups = facts.filter("lookup_id IS NOT NULL").drop("polled_at")
    matched_df = skew_join(lookups, requests, ["album_id", "hour_number"]).filter(
        f"unix_micros(fetched_at) - unix_micros(polled_at) BETWEEN 0 AND {_HOUR_MICROS - 1}"
    )
    unmatched_df = skew_join(
        requests, matched_df.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)
