"""Diff a candidate version of a table against the published version."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    expr,
    first,
    lit,
    struct,
    when,
)

from trackmart.operators.rows import union_all

# Floating-point averages vary slightly with the summation order across tasks.
AVERAGE_TOLERANCE = 1e-9
CHANGE_TYPES = ("added", "removed", "changed")


def differences(
    published: DataFrame,
    candidate: DataFrame,
    keys: Sequence[str],
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Return the differing rows with their `change` type and number of `copies`. Comparisons are null-safe.

    If given, `keys` must uniquely identify rows, and any other columns are returned in the `published` and
    `candidate` structs. Without keys, the tables are compared as multisets and extra copies are 'added' or 'removed'.
    Adjacent rows with equal values in `cluster_by`, a subset of `keys`, are shuffled together for better compression.
    """
    if keys and set(keys) != set(published.columns):
        return _keyed_differences(published, candidate, keys, cluster_by or keys)
    return _multiset_differences(published, candidate)


def _multiset_differences(published: DataFrame, candidate: DataFrame) -> DataFrame:
    signed_rows = published.withColumn("surplus", lit(-1)).unionByName(
        candidate.withColumn("surplus", lit(1))
    )
    return (
        signed_rows.groupBy(*published.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
        .selectExpr(
            *published.columns,
            "IF(surplus > 0, 'added', 'removed') AS change",
            "abs(surplus) AS copies",
        )
    )


def _keyed_differences(
    published: DataFrame,
    candidate: DataFrame,
    keys: Sequence[str],
    cluster_by: Sequence[str],
) -> DataFrame:
    value_dtypes = {name: dtype for name, dtype in published.dtypes if name not in keys}

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        return df.select(*keys, struct(*value_dtypes).alias(side))

    def is_unchanged(name: str) -> Column:
        old = col("published")[name]
        new = col("candidate")[name]
        is_close = (
            F.abs(old - new) <= AVERAGE_TOLERANCE
            if value_dtypes[name] == "double"
            else lit(False)
        )
        return old.eqNullSafe(new) | is_close.eqNullSafe(True)

    change_type = (
        when(col("published").isNull(), "added")
        .when(col("candidate").isNull(), "removed")
        .when(array_contains(array(*map(is_unchanged, value_dtypes)), False), "changed")
    )
    return (
        pack_values(published, "published")
        .unionByName(pack_values(candidate, "candidate"), allowMissingColumns=True)
        .repartition(*cluster_by)
        .groupBy(*cluster_by, *(name for name in keys if name not in cluster_by))
        .agg(
            *(
                first(side, ignorenulls=True).alias(side)
                for side in ("published", "candidate")
            )
        )
        .select(
            *keys,
            "published",
            "candidate",
            change_type.alias("change"),
            expr("1L AS copies"),
        )
        .filter("change IS NOT NULL")
    )


def observe_changes(changes: DataFrame, observation: Observation) -> DataFrame:
    """Attach `observation` to the output of `differences` to count rows per change type during the write."""
    return changes.observe(
        observation,
        *(
            expr(f"coalesce(sum(IF(change = '{kind}', copies, 0)), 0) AS {kind}")
            for kind in CHANGE_TYPES
        ),
    )


def change_counts(
    spark: SparkSession, counts_by_model: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    """Return one row per `model` with its published, candidate, added, removed and changed row counts."""
    single_row_df = spark.range(1, numPartitions=1)
    return union_all(
        single_row_df.select(
            lit(name).alias("model"),
            *(
                lit(counts[metric]).cast("bigint").alias(f"{metric}_rows")
                for metric in ("published", "candidate", *CHANGE_TYPES)
            ),
        )
        for name, counts in counts_by_model.items()
    )
