"""Per-group ranking and top-N selection without shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from trackmart.operators.joins import skew_join
from trackmart.sources.scratch import materialize


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_column`.

    For a constant limit of up to 1,000, Spark applies the group limit in each task before the shuffle,
    so large groups do not cause skew.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_column} <= {limit}")


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values in each group, using partial aggregation."""
    value_columns = [name for name in df.columns if name not in keys]
    last_row = max_by(struct(*value_columns), struct(*order_by))
    return df.groupBy(*keys).agg(last_row.alias("last")).select(*keys, "last.*")


def most_frequent(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return the mode of `value_column` and its `occurrences` per group, breaking ties by smallest value."""
    counts = df.groupBy(*keys, value_column).count()
    return counts.groupBy(*keys).agg(
        min_by(value_column, struct(-col("count"), value_column)).alias(value_column),
        F.max("count").alias("occurrences"),
    )


def row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    rank_column: str,
) -> DataFrame:
    """Add a 1-based row number as `rank_column`, per group or globally if `keys` is empty.

    Rows are range partitioned, materialized and numbered within each partition. Only the partition row
    counts go to a single task, to compute the offsets.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("_range")) - col(
        "count"
    )
    offsets = (
        partitioned.groupBy(range_keys)
        .count()
        .select(*range_keys, offset.alias("_before"))
    )
    ranked = partitioned.withColumn(
        rank_column,
        row_number().over(Window.partitionBy(range_keys).orderBy(*order_by)),
    )
    with_offsets = skew_join(ranked, offsets, range_keys)
    return with_offsets.selectExpr(
        *df.columns, f"_before + {rank_column} AS {rank_column}"
    )
