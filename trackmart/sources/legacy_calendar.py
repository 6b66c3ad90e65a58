"""Parquet support for readers such as Spark 2 and Hive, whose calendar is Julian up to 1582-10-04 and then Gregorian."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, month, unix_date, when

from trackmart.session import LEGACY_CALENDAR, temporary_settings
from trackmart.sources.folders import write_parquet

FIRST_GREGORIAN_DAY = "1582-10-15"

# Timestamps are rebased using the writer's time zone, which is recorded in the file metadata.
_UTC_TIMESTAMP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def write_legacy_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet in the hybrid calendar. The file metadata records this, so Spark needs no config to read it.

    The ten dates missing from the hybrid calendar map to the first Gregorian day. Spark has no writer option
    for rebasing, so the session config is overridden for the duration of the write.
    """
    with temporary_settings(df.sparkSession, LEGACY_CALENDAR | _UTC_TIMESTAMP_SETTINGS):
        return write_parquet(df, path)


def to_hybrid_epoch_day(date: Column) -> Column:
    """Convert a date read from legacy Parquet to its stored value: days since 1970-01-01 in the hybrid calendar."""
    # The offset between the calendars changes at the end of February in century years that are Julian-only leap years.
    year = F.year(date) - (month(date) <= 2).cast("int")
    offset_days = floor(year / 100) - floor(year / 400) - 2
    return (
        unix_date(date)
        + when(date < lit(FIRST_GREGORIAN_DAY).cast("date"), offset_days).otherwise(0)
    ).cast("int")
