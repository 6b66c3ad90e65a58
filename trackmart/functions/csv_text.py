"""Strict validation and repair of individual CSV lines.

Spark's CSV reader is lenient about invalid quoting, so it cannot detect a malformed line or report what
is wrong with it. Here a field is either quoted (enclosed in double quotes, with inner quotes doubled) or
unquoted (no comma, not starting with a quote). The patterns use possessive quantifiers to avoid
backtracking, so matching is linear in the line length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    when,
)

_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?>"{_QUOTED_TEXT_PATTERN}"|[^,"][^,]*+|)'


def has_field_count(line: Column, count: int) -> Column:
    """Check whether the line consists of exactly `count` well-formed fields."""
    return line.rlike(rf"\A(?:{_FIELD_PATTERN},){{{count - 1}}}+{_FIELD_PATTERN}\z")


def is_well_quoted(line: Column) -> Column:
    """Check whether the line consists of well-formed fields, regardless of their number."""
    return line.rlike(rf"\A(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\z")


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the line is well-formed up to a final field with an unclosed quote."""
    return line.rlike(rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z')


def starts_inside_quotes(line: Column) -> Column:
    """Check whether the line parses as the continuation of a quoted field, followed by well-formed fields."""
    return line.rlike(rf'\A{_QUOTED_TEXT_PATTERN}"(?:,{_FIELD_PATTERN})*+\z')


def count_terminated_fields(line: Column) -> Column:
    """Count the consecutive well-formed, comma-terminated fields at the start of the line."""
    return regexp_count(line, lit(rf"\G{_FIELD_PATTERN},"))


def field_values(line: Column) -> Column:
    """Split a well-formed line into unquoted, unescaped field values. Empty fields become null."""

    def unquote_field(field: Column) -> Column:
        unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return (
            when(field.isin("", '""'), None)
            .when(field.startswith('"'), unquoted)
            .otherwise(field)
        )

    return transform(
        regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1),
        unquote_field,
    )


def drop_inner_quotes(line: Column) -> Column:
    """Remove double quotes that are neither adjacent to a comma nor at the start or end of the line."""
    return regexp_replace(line, r'(?<=[^,])"(?=[^,])', "")


def strip_stray_quotes(line: Column | str) -> Column:
    """Remove double quotes with no adjacent comma in a single left-to-right pass.

    Unlike `drop_inner_quotes`, this also removes quotes at the start and end of the line. It can miss inner
    quotes, because each match consumes the adjacent characters: a"b"c becomes ab"c.
    """
    return regexp_replace(line, r'(\A|[^,])"([^,]|\z)', "$1$2")
