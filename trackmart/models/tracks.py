"""Track-level models: the fact table, popular tracks, and label and release year summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, year

from trackmart.catalog import CHART_LENGTH, POPULARITY_THRESHOLD
from trackmart.models.totals import aggregates_for
from trackmart.schemas import TRACK_COLUMNS


def count_and_mean_popularity(df: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Return each group's row count as `total_tracks` and its mean non-null popularity as `avg_popularity`."""
    aggregates = aggregates_for(df)
    return df.groupBy(*group_keys).agg(
        aggregates.track_rows.alias("total_tracks"),
        aggregates.popularity_mean.alias("avg_popularity"),
    )


def combine(live: DataFrame, historic: DataFrame) -> DataFrame:
    """Union both feeds into the fact table, keeping duplicates within and across feeds."""
    return live.selectExpr(*TRACK_COLUMNS).unionByName(
        historic.selectExpr(*TRACK_COLUMNS)
    )


def popular(tracks: DataFrame) -> DataFrame:
    """Return the title, URI and popularity of rows above the popularity threshold."""
    return tracks.filter(col("popularity") > POPULARITY_THRESHOLD).select(
        "track_name", "track_uri", "popularity"
    )


def label_activity(tracks: DataFrame) -> DataFrame:
    """Return the top labels by row count, breaking ties by ascending label."""
    labels = count_and_mean_popularity(tracks.filter("label IS NOT NULL"), "label")
    return labels.orderBy(desc("total_tracks"), "label").limit(CHART_LENGTH)


def by_release_year(tracks: DataFrame) -> DataFrame:
    """Return the row count and mean popularity per release year. Undated rows are grouped under a null year."""
    return count_and_mean_popularity(tracks, year("release_date").alias("release_year"))
