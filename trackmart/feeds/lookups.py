"""Derive the latest attributes of each artist and album from the lookup logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit

from trackmart.functions.lists import sorted_set
from trackmart.operators.ranking import last_per_group
from trackmart.schemas import ARTIST_URI_PREFIX

RECENCY_COLUMNS = ["fetched_at", "lookup_id"]


def to_artist_uri(artist_id: Column | str) -> Column:
    """Convert an artist ID to the URI used in the track tables."""
    return concat(lit(ARTIST_URI_PREFIX), artist_id)


def get_latest_details(lookups: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return `columns` from the latest lookup for each key, breaking ties by latest arrival."""
    return last_per_group(
        lookups.select(key, *RECENCY_COLUMNS, *columns), [key], RECENCY_COLUMNS
    ).select(key, *columns)


def get_latest_genres(artist_lookups: DataFrame) -> DataFrame:
    """Return each `artist_id` with its latest `genres` as a sorted, deduplicated array, which may be empty."""
    return get_latest_details(artist_lookups, "artist_id", "genres").withColumn(
        "genres", sorted_set("genres")
    )


def get_latest_names(artist_lookups: DataFrame) -> DataFrame:
    """Return each `artist_uri` with its latest non-null `artist_name`."""
    names = get_latest_details(
        artist_lookups.filter("artist_name IS NOT NULL"), "artist_id", "artist_name"
    )
    return names.select(to_artist_uri("artist_id").alias("artist_uri"), "artist_name")
