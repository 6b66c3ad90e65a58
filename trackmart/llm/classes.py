"""Deduplication by connected component: assign each row to a component and keep one row per component."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from trackmart.llm.frames import annotate, prepare_lookup_table


def assign_components(df: DataFrame, key: str, star_edges: DataFrame) -> DataFrame:
    """Add `component_id`, the smallest `key` in the row's component according to `star_edges`, and a `kept` flag.

    A row is kept if its key equals its component ID. Rows with a null key have no component and are kept.
    """

    def build_component_columns(edge: Column) -> dict[str, Column]:
        return {"component_id": coalesce(edge["low"], col(key)), "kept": edge.isNull()}

    return annotate(df, star_edges, {"high": col(key)}, build_component_columns)


def deduplicate_by_component(
    docs: DataFrame, components: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return the row with the kept key for each component. If several rows share that key, pick the lowest hash."""
    duplicate_keys = (
        components.filter(col(key).isNotNull())
        .groupBy(key, "kept")
        .agg(count("*").alias("rows"))
        .filter("rows > 1 OR NOT kept")
    )
    duplicate_keys = prepare_lookup_table(duplicate_keys)
    unique_docs = docs.join(duplicate_keys.select(col(key)), key, "left_anti").select(
        *map(_quote_identifier, docs.columns)
    )
    tied_keys = duplicate_keys.filter("kept").select(key)
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = docs.select(key, struct("*").alias("row")).join(
        tied_keys, key, "left_semi"
    )
    deduplicated = tied_docs.groupBy(key).agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
