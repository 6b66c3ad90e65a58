"""Album transfers between record labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from trackmart.functions.times import MINUTE
from trackmart.matching.labels import label_key
from trackmart.operators.periods import build_validity_periods
from trackmart.operators.ranking import last_per_group
from trackmart.sources.scratch import materialize


def count_label_transfers(album_lookups: DataFrame) -> DataFrame:
    """Count the albums transferred per pair of labels, with the first and last time a transfer was observed.

    Labels are compared by `label_key`, so a spelling change is not a transfer. Lookups without a label are
    ignored, and an album's lookups with the same timestamp are deduplicated by keeping the last to arrive.
    """
    labelled = album_lookups.select(
        "album_id", "fetched_at", "lookup_id", label_key("label").alias("owner")
    )
    deduplicated = last_per_group(
        labelled.filter("owner != ''"), ["album_id", "fetched_at"], ["lookup_id"]
    )
    periods = build_validity_periods(
        deduplicated, "album_id", "fetched_at", "owner", slice_seconds=MINUTE
    )
    changed_versions = materialize(
        periods.filter("version_no > 1 OR valid_to IS NOT NULL")
    )
    previous_versions = changed_versions.selectExpr(
        "album_id", "version_no + 1 AS version_no", "owner AS from_label_key"
    )
    return (
        changed_versions.join(previous_versions, ["album_id", "version_no"])
        .groupBy("from_label_key", col("owner").alias("to_label_key"))
        .agg(
            count_distinct("album_id").alias("album_count"),
            F.min("valid_from").alias("first_seen"),
            F.max("valid_from").alias("last_seen"),
        )
    )
