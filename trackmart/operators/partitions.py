"""Repartitioning that keeps partition size stable as the input grows."""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def spread(
    df: DataFrame, rows: int, *keys: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count to the number of `rows` the next step processes.

    AQE sizes partitions by compressed bytes and never exceeds the session's shuffle partition count.
    An aggregation whose grouping includes `keys` runs entirely after this shuffle, so the preceding stage
    builds no hash table. The keys should not be heavily skewed.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(num_cores, math.ceil(rows / rows_per_task)), *keys)
