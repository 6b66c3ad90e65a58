"""Row-level transformations that require no shuffle."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, split, trim


def explode_comma_list(df: DataFrame, list_column: str, item_column: str) -> DataFrame:
    """Explode a comma-separated column into one row per item, trimming surrounding spaces.

    Empty and duplicate items are kept. A null list produces no rows.
    """
    exploded = df.withColumn(item_column, explode(split(list_column, ",")))
    return exploded.withColumn(item_column, trim(item_column))


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column like `withColumn`, but evaluate `expression` once per row regardless of downstream use.

    Predicate pushdown inlines a projected expression into every pushed filter, which would parse the
    same text several times. The optimizer does not push filters through a generator's output.
    """
    return df.withColumn(name, explode(array(expression)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. All must have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
