"""Shared DataFrame helpers for broadcasting small results and models to avoid shuffling document text."""

import pickle
from collections.abc import Callable, Mapping
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, length, lit, struct

from trackmart.sources.scratch import materialize_with_metrics

MAX_BROADCAST_SETTING = "spark.trackmart.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 48 * 2**20
MAX_MODEL_BYTES = 256 * 2**20
# Estimated size of a row with a few numeric columns in a broadcast hash table.
ROW_BYTES = 64


def prepare_lookup_table(df: DataFrame, extra_bytes: Column | None = None) -> DataFrame:
    """Materialize a DataFrame for the right side of a join, adding a broadcast hint if it is small enough.

    It is broadcast if its estimated size, including `extra_bytes` per row for strings and arrays, is within the
    session's `spark.trackmart.maxBroadcastBytes`. Larger tables use a shuffle join, with the same result.
    """
    row_size = (
        lit(ROW_BYTES)
        if extra_bytes is None
        else ROW_BYTES + coalesce(extra_bytes.cast("long"), lit(0))
    )
    materialized_df, metrics = materialize_with_metrics(df, size=F.sum(row_size))
    max_bytes = int(
        df.sparkSession.conf.get(MAX_BROADCAST_SETTING, str(MAX_BROADCAST_BYTES))
    )
    return (
        broadcast(materialized_df)
        if (metrics["size"] or 0) <= max_bytes
        else materialized_df
    )


def annotate(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `lookup_df` and add the columns `derive_columns` builds from the lookup struct (null if unmatched).

    `join_keys` maps lookup columns to expressions on `df`. The join is null-safe, which also lets adaptive query
    execution split skewed keys. Column names in `lookup_df` cannot collide with those in `df`.
    """
    temp_name = unique_column_name(df, "note")
    lookup_row = col(temp_name)
    join_conditions = [
        value.eqNullSafe(lookup_row[key]) for key, value in join_keys.items()
    ]
    joined_df = df.join(
        lookup_df.select(struct("*").alias(temp_name)), join_conditions, "left"
    )
    return joined_df.withColumns(dict(derive_columns(lookup_row))).drop(temp_name)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct expression as a top-level column."""
    temp_name = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_name, struct_col)
    return struct_df.withColumns(
        {
            field: col(temp_name)[field]
            for field in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform on `doc_id` and `text` that filters rows or edits text, returning only the original columns.

    If `n_chars` is present, it is reduced by the number of characters removed.
    """
    original_row = struct("*").withField("text", length("text"))
    transformed_df = transform(
        docs.select("doc_id", "text", original_row.alias("whole"))
    )
    row = col("whole").withField("text", col("text"))
    if "n_chars" in docs.columns:
        removed_chars = coalesce(col("whole.text") - length("text"), lit(0))
        row = row.withField("n_chars", col("whole.n_chars") - removed_chars)
    return transformed_df.select(row.alias("whole")).select("whole.*")


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it at every reference."""
    return F.transform(array(value), func)[0]


def utf8_bytes(column_name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column_name), lit("")).cast("binary")


def share(spark: SparkSession, model: Any) -> Callable[[], Any]:
    """Broadcast a model after checking its size, and return a loader that tasks call to deserialize their own copy."""
    serialized = cloudpickle.dumps(model)
    if len(serialized) > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {len(serialized):,} bytes is too large to broadcast; lower its size parameter."
        )
    broadcast_model = spark.sparkContext.broadcast(serialized)
    return lambda: pickle.loads(broadcast_model.value)
