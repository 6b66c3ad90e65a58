"""Pre-aggregate track rows once, so that each model does not have to repeat the aggregation."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

# Apart from popularity, the aggregate models read only these columns.
TRACK_ATTRIBUTES = (
    "track_uri",
    "track_name",
    "artist_names",
    "artist_genres",
    "label",
    "release_date",
)


class TrackAggregates(NamedTuple):
    """Aggregate expressions over a group of track rows. Their results can be rolled up to a coarser grain."""

    track_rows: Column
    rated_rows: Column
    popularity_sum: Column
    popularity_max: Column

    @property
    def popularity_mean(self) -> Column:
        return try_divide(self.popularity_sum, self.rated_rows)


def aggregates_for(df: DataFrame) -> TrackAggregates:
    """Return the aggregate expressions for `df`, which holds either raw track rows or `track_totals` output."""
    if set(TrackAggregates._fields) <= set(df.columns):
        return TrackAggregates(
            F.sum("track_rows"),
            F.sum("rated_rows"),
            F.sum("popularity_sum"),
            F.max("popularity_max"),
        )
    return TrackAggregates(
        count("*"), count("popularity"), F.sum("popularity"), F.max("popularity")
    )


def track_totals(tracks: DataFrame) -> DataFrame:
    """Group track rows by `TRACK_ATTRIBUTES` and compute their `TrackAggregates`. Null grouping keys are kept."""
    aggregates = aggregates_for(tracks)._asdict()
    return tracks.groupBy(*TRACK_ATTRIBUTES).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
