"""Incrementally update the genre-by-year table by reprocessing one feed instead of both."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from trackmart.models.genres import explode_dated_genres
from trackmart.sources.warehouse import Warehouse


class IncrementalGenreByYear:
    """Maintains the `genre_by_year` table from additive per-feed totals.

    Replacing a feed overwrites its totals instead of applying a delta to a running sum. Retried or resumed
    updates therefore never double count, and groups that no longer appear in any feed are dropped.
    """

    def __init__(self, warehouse: Warehouse):
        self._totals = warehouse.table("genre_by_year_totals")
        self._summary = warehouse.table("genre_by_year")

    def exists(self) -> bool:
        return self._totals.exists()

    def reflects(self, historic_version: str) -> bool:
        """Return whether the stored totals were computed from this version of the historic table."""
        return self._totals.holds(historic_version)

    def rebuild(self, tracks: DataFrame, historic_version: str) -> DataFrame:
        """Fully rebuild the table from the rows of all feeds, identified by the `feed` column."""
        return self._store(_feed_totals(tracks), historic_version)

    def replace_feed(
        self, feed: str, tracks: DataFrame, historic_version: str
    ) -> DataFrame:
        """Recompute one feed's totals from `tracks` and update the table, without reading other feeds' source rows."""
        other_totals = self._totals.read().filter(col("feed") != feed)
        return self._store(
            other_totals.unionByName(
                _feed_totals(tracks.withColumn("feed", lit(feed)))
            ),
            historic_version,
        )

    def _store(self, totals: DataFrame, historic_version: str) -> DataFrame:
        grouped_totals = self._totals.replace(totals, label=historic_version).groupBy(
            "release_year", "genre"
        )
        return self._summary.replace(
            grouped_totals.agg(
                F.sum("occurrences").alias("total_tracks"),
                try_divide(F.sum("popularity_sum"), F.sum("rated")).alias(
                    "avg_popularity"
                ),
            )
        )


def _feed_totals(tracks: DataFrame) -> DataFrame:
    return (
        explode_dated_genres(tracks)
        .groupBy("feed", "release_year", "genre")
        .agg(
            count("*").alias("occurrences"),
            count("popularity").alias("rated"),
            F.sum("popularity").alias("popularity_sum"),
        )
    )
