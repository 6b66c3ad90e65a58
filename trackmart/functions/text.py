"""String comparison helpers that do not use Unicode case mapping."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substr, translate, trim, when


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def is_blank(text: Column | str) -> Column:
    """Check whether the string is null, empty or only spaces."""
    return coalesce(trim(text) == "", lit(True))


def after_prefix(text: Column, prefix: str) -> Column:
    """Return the substring after `prefix`, or null if the string does not start with it."""
    return when(text.startswith(prefix), substr(text, lit(len(prefix) + 1)))
