"""Date and timestamp helpers. Calendar fields are computed in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_seconds,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMEZONE_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_STRICT_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:{_TIMEZONE_PATTERN})\z"
)
# Capture groups: date, hour, minute, second, fraction, time zone. Only the date is required.
_LENIENT_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN})(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?({_TIMEZONE_PATTERN})?)?\z"


def pad_partial_date(text: Column) -> Column:
    """Append '-01-01' to four-character strings and '-01' to seven-character strings, leaving others unchanged."""
    length = F.length(text)
    return concat(
        text, when(length == 4, "-01-01").when(length == 7, "-01").otherwise("")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date from year 0001 onward. Anything else becomes null."""
    return regexp_extract(text, rf"\A{_DATE_PATTERN}\z", 0).try_cast("date")


def iso_instant(text: Column) -> Column:
    """Parse yyyy-MM-dd with an optional ISO 8601 time as a timestamp, defaulting to UTC. Invalid input becomes null."""
    with_separators = regexp_replace(
        text, _LENIENT_TIMESTAMP_PATTERN, r"$1T$2:$3:$4.$5\0$6"
    )
    with_time = regexp_replace(with_separators, r"(?<=[T:])(?=[:.])", "00")
    with_zone = regexp_replace(with_time, r"(\.\d+)\z", "$1Z")
    normalized = when(text.rlike(_STRICT_TIMESTAMP_PATTERN), text).when(
        text.rlike(_LENIENT_TIMESTAMP_PATTERN), with_zone
    )
    return normalized.try_cast("timestamp")


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(time_bucket(timestamp, HOUR) * HOUR)


def format_hour_partition(timestamp: Column | str) -> Column:
    """The instant's UTC hour as text fit for a folder name, like '2025-04-30T18'. It sorts by time."""
    hour_of_day = pmod(time_bucket(timestamp, HOUR), 24)
    return concat_ws(
        "T",
        utc_date(timestamp).cast("string"),
        lpad(hour_of_day.cast("string"), 2, "0"),
    )


def decade(year: Column) -> Column:
    """Round the year down to the start of its decade."""
    return (floor(year / 10) * 10).cast("int")
