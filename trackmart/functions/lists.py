"""Helpers for comma-separated lists, the format the track tables use for artists and genres."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    coalesce,
    concat_ws,
    sort_array,
    split,
    substring_index,
    transform,
    trim,
)

SEPARATOR = ", "


def pieces(comma_list: Column | str) -> Column:
    """Split a comma-separated list into space-trimmed elements. '' yields one empty element; null stays null."""
    return transform(split(comma_list, ","), lambda element: trim(element))


def piece_count(comma_list: Column | str) -> Column:
    """Count the elements, including empty ones and duplicates."""
    return array_size(split(comma_list, ","))


def first_piece(comma_list: Column | str) -> Column:
    """Return the first element, which in an artist list is the lead artist."""
    return trim(substring_index(comma_list, ",", 1))


def distinct_pieces(comma_list: Column | str) -> Column:
    """Return the distinct non-empty elements."""
    return array_remove(array_distinct(pieces(comma_list)), "")


def sorted_set(values: Column | str) -> Column:
    """Return an array's distinct non-null values in code-point order, or an empty array for null."""
    return coalesce(sort_array(array_distinct(array_compact(values))), array())


def joined(values: Column | str) -> Column:
    """Join an array's non-null values into a comma-separated list, or '' if there are none."""
    return concat_ws(SEPARATOR, values)


def format_copyrights(notices: Column | str) -> Column:
    """Format copyright notices as a comma-separated list of 'type text'. Null fields become ''; null stays null."""

    def format_notice(notice: Column) -> Column:
        return array_join(
            array(notice["type"], notice["text"]), " ", null_replacement=""
        )

    return array_join(transform(notices, format_notice), SEPARATOR)
