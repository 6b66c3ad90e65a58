"""Comparing results as bags of rows."""

import math
from collections import Counter
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from trackmart.sources.inputs import SCHEMAS
from trackmart.sql_text import sql_text


def plain(value):
    """A value in a form that is the same from both engines, and hashable."""
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    return value


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """The frame's rows as tuples, in a fixed order."""
    return sort_rows((frame.select(*columns) if columns else frame).collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(map(plain, rows), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [value for value in row if isinstance(value, float)]


def _rows_match(row: tuple, other: tuple) -> bool:
    return len(row) == len(other) and all(
        (
            math.isclose(a, b, rel_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(row, other)
    )


def assert_rows_equal(actual: DataFrame, expected) -> None:
    """The frame holds exactly the expected rows, each as often, in any order."""
    found = rows_of(actual)
    wanted = (
        rows_of(expected) if isinstance(expected, DataFrame) else sort_rows(expected)
    )
    if len(found) != len(wanted) or not all(map(_rows_match, found, wanted)):
        surplus = Counter(found) - Counter(wanted)
        missing = Counter(wanted) - Counter(found)
        raise AssertionError(
            f"{len(found)} rows instead of {len(wanted)}\nsurplus: {list(surplus)[:3]}\nmissing: {list(missing)[:3]}"
        )


def assert_matches_sql(actual: DataFrame, name: str, data_dir: str) -> None:
    """The frame has the columns and rows that DuckDB gives for the named statement."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(sql_text(name))
        assert actual.columns == result.columns
        assert_rows_equal(actual, result.fetchall())
