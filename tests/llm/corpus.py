"""Helpers for building small test corpora. All text is synthetic."""

import random
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trackmart.llm.frames import MAX_BROADCAST_SETTING

DOCUMENT_SCHEMA = "doc_id long, text string"
# Intermediate column names used by the operators, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "note",
    "record",
    "version",
    "hash",
    "line",
    "key",
    "block",
    "first",
    "high",
    "row",
    "whole",
    "rank",
    "a.b",
)


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame coalesced to three partitions, with extra columns to expose name collisions."""
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )


def assert_preserves_extra_columns(rows) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, alphabet: str = "abé😀"
) -> str:
    """Apply `num_edits` random insertions, deletions or substitutions to the text."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        num_inserted, num_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:pos] + rng.choice(alphabet) * num_inserted + text[pos + num_deleted :]
        )
    return text


def find_component_ids(ids, edges) -> dict:
    """Map each ID to the smallest ID in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


@contextmanager
def without_broadcasts(spark: SparkSession):
    """Disable broadcast joins to force the shuffle joins that operators use on a large corpus."""
    config_keys = (MAX_BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for key in config_keys:
        spark.conf.set(key, "-1")
    try:
        yield
    finally:
        for key in config_keys:
            spark.conf.unset(key)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(operator in plan for operator in ("EvalPython", "InPandas", "InArrow"))
