"""Many-to-many joins for generating row pairs."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, pmod, xxhash64

from trackmart.operators.joins import skew_join
from trackmart.sources.scratch import materialize_with_metrics

TILE_ROWS = 64
# Tiles are hash partitioned, so the work per task must be small to keep the largest task near the mean.
PAIRS_PER_TASK = 50_000
MAX_TASKS_PER_CORE = 16


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join on non-null `keys`, salting each key in proportion to its row count.

    AQE detects skew from input size, so it misses moderately sized keys that produce huge outputs.
    This join salts a hot key's left rows into tiles of about `tile_rows` rows and replicates its right
    rows to each tile. The tiles are repartitioned to an explicit count based on the measured number of
    pairs, so neither a broadcast nor partition coalescing can reduce parallelism. Other keys are joined
    without salting. Both inputs are read more than once.
    """
    tile_counts = left.groupBy(*keys).agg(
        expr(f"ceil(count(*) / {tile_rows}) AS _tiles")
    )
    hot_keys, metrics = materialize_with_metrics(
        tile_counts.filter("_tiles > 1"), keys=count("*")
    )
    if not metrics["keys"]:
        return skew_join(left, right, keys)

    hot_right, metrics = materialize_with_metrics(
        skew_join(right, hot_keys, keys), copies=F.sum("_tiles")
    )
    num_tasks = get_task_count(
        left.sparkSession, (metrics["copies"] or 0) * tile_rows / PAIRS_PER_TASK
    )
    join_keys = [*keys, "_tile"]
    salted = skew_join(left, hot_keys, keys).withColumn(
        "_tile", pmod(xxhash64(*left.columns), col("_tiles"))
    )
    replicated = hot_right.repartition(num_tasks).withColumn(
        "_tile", expr("explode(sequence(0, _tiles - 1))")
    )
    tiled = (
        salted.drop("_tiles")
        .repartition(num_tasks, *join_keys)
        .join(replicated.drop("_tiles").repartition(num_tasks, *join_keys), join_keys)
    )
    untiled = skew_join(skew_join(left, hot_keys, keys, "left_anti"), right, keys)
    return untiled.unionByName(tiled.drop("_tile"))


def get_task_count(spark: SparkSession, estimated_tasks: float) -> int:
    """Round `estimated_tasks` up to a positive task count, capped at enough to saturate the cluster."""
    max_tasks = max(
        spark.sparkContext.defaultParallelism * MAX_TASKS_PER_CORE,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(1, min(math.ceil(estimated_tasks), max_tasks))
