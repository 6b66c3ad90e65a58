"""Materialize intermediate results in a shared scratch directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from trackmart.sources.filesystem import Location

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"

# The directory that `materialize` created for each DataFrame. Only these paths are ever deleted.
_materialized_paths: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()
_scope: ContextVar[list[DataFrame] | None] = ContextVar("scratch_scope", default=None)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    scratch_dir = (
        spark.conf.get(SCRATCH_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if scratch_dir:
        return scratch_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SCRATCH_DIR_SETTING} to a folder that all executors can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trackmart-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path. It includes the application ID to identify files orphaned by a crash."""
    return f"{get_scratch_dir(spark)}/trackmart-{purpose}-{spark.sparkContext.applicationId}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
    """Write a DataFrame to the scratch directory and read it back, computing it once and truncating its lineage.

    Unlike `checkpoint()`, Parquet allows column pruning downstream and gives the optimizer the actual
    size instead of an estimate that compounds across iterations. The files are deleted on `release` or
    when the application exits. In a loop, pass the previous iteration's DataFrame as `replacing` to
    release it once the new one is written.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    temp_dir = Location(spark, path)
    temp_dir.create_temporary_folder()
    df.write.mode("append").parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = temp_dir
    _register_in_scope(materialized_df)
    if replacing is not None:
        release(replacing)
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, replacing: DataFrame | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect aggregate metrics during the write, avoiding a second pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        materialize(df.observe(observation, *metric_columns), replacing),
        observation.get,
    )


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if (temp_dir := _materialized_paths.pop(df, None)) is not None:
            temp_dir.remove_temporary_folder()


@contextmanager
def scratch_scope(keep_last: bool = False) -> Iterator[None]:
    """Release the DataFrames materialized in the block on exit. `keep_last` retains the last one as its result."""
    materialized_dfs: list[DataFrame] = []
    token = _scope.set(materialized_dfs)
    try:
        yield
    finally:
        _scope.reset(token)
        if keep_last and materialized_dfs:
            _register_in_scope(materialized_dfs.pop())
        release(*materialized_dfs)


def _register_in_scope(df: DataFrame) -> None:
    if (scope := _scope.get()) is not None:
        scope.append(df)
