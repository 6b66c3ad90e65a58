"""The artist dimension (SCD Type 1) and genre history (SCD Type 2), loaded incrementally from batches of lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from trackmart.feeds.lookups import RECENCY_COLUMNS
from trackmart.functions.lists import joined, sorted_set
from trackmart.functions.times import MINUTE
from trackmart.operators.periods import build_validity_periods
from trackmart.operators.ranking import last_per_group
from trackmart.plans.derived import KeyedDerivedTable, TimelineSpec
from trackmart.sources.scratch import scratch_scope
from trackmart.sources.tables import KeyedTable
from trackmart.sources.warehouse import Warehouse


@scratch_scope()
def merge_into_dimension(dimension: KeyedTable, lookups: DataFrame) -> DataFrame:
    """Upsert a batch of lookups into the artist dimension and return the updated table.

    Existing rows are aggregated together with the new lookups. Using only a maximum and a minimum makes
    the merge idempotent and independent of batch order.
    """
    candidates = _with_genre_text(lookups).withColumn(
        "first_fetched_at", col("fetched_at")
    )
    return dimension.merge(candidates, _get_latest_artists)


def _get_latest_artists(candidates: DataFrame) -> DataFrame:
    latest = max_by(
        struct("lookup_id", "fetched_at", "artist_name", "genres"),
        struct(*RECENCY_COLUMNS),
    )
    merged = candidates.groupBy("artist_id").agg(
        latest.alias("current"), F.min("first_fetched_at").alias("first_fetched_at")
    )
    return merged.select("artist_id", "current.*", "first_fetched_at")


def merge_into_genre_history(warehouse: Warehouse, lookups: DataFrame) -> DataFrame:
    """Merge a batch of lookups into `artist_genre_history`; late-arriving rows may split or merge existing periods."""
    timeline = TimelineSpec(
        "artist_id",
        "fetched_at",
        "valid_from",
        genre_versions,
        numbered_by="version_no",
    )
    history = KeyedDerivedTable(warehouse, "artist_genre_history", timeline)
    return history.add(
        _with_genre_text(lookups).select("artist_id", *RECENCY_COLUMNS, "genres")
    )


def genre_versions(observations: DataFrame) -> DataFrame:
    """Build validity periods for each artist's genres. Time slicing limits skew from heavily looked-up artists."""
    deduplicated = last_per_group(
        observations, ["artist_id", "fetched_at"], ["lookup_id"]
    )
    return build_validity_periods(
        deduplicated, "artist_id", "fetched_at", "genres", slice_seconds=MINUTE
    ).drop("observations")


def _with_genre_text(lookups: DataFrame) -> DataFrame:
    return lookups.withColumn("genres", joined(sorted_set("genres")))
