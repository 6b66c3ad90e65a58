"""Parse numbers and booleans from dirty strings. Unparseable values become null, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, when

MILLISECONDS_PER_MINUTE = 60_000


def digits_to_int(text: Column | str) -> Column:
    """Strip all but ASCII digits and cast to int: '#2' becomes 2, '-3' becomes 3, '7.0' becomes 70."""
    return regexp_replace(text, "[^0-9]", "").try_cast("int")


def digits_to_double(text: Column | str) -> Column:
    """Strip all but digits and dots and cast to double: '215,000.5 ms' becomes 215000.5."""
    return finite_or_null(regexp_replace(text, "[^0-9.]", "").try_cast("double"))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def to_minutes(milliseconds: Column) -> Column:
    """Convert milliseconds to minutes."""
    return milliseconds / MILLISECONDS_PER_MINUTE


def strict_boolean(text: Column) -> Column:
    """Parse exactly 'true' or 'false' as a boolean. Anything else, including 'TRUE' or padded text, becomes null."""
    return when(text.isin("true", "false"), text == "true")
