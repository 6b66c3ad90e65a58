"""Incrementally maintained derived tables that support late-arriving data.

A result such as "periods of equal popularity" cannot be updated from its own rows: a late observation
may split a period, and computing the split requires the source observations. Each batch therefore appends
its pre-aggregated facts to a log table, and the affected part of the result is recomputed from that log.
Batches are idempotent: retrying after a failure at any step produces the same tables.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, timestamp_micros

from trackmart.operators.joins import skew_join
from trackmart.sources.scratch import materialize_with_metrics, scratch_scope
from trackmart.sources.tables import AffectedKeys
from trackmart.sources.warehouse import Warehouse

Derivation = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TimelineSpec:
    """Specifies how `derive` computes the rows for each `key` from facts timestamped by `fact_time`.

    By default, each row is a period that starts at `row_time` and depends on no earlier fact. `numbered_by`
    optionally names the column that numbers a key's periods. With `are_events`, each row is instead an event
    at `row_time` that records a change from the previous fact.
    """

    key: str
    fact_time: str
    row_time: str
    derive: Derivation
    are_events: bool = False
    numbered_by: str | None = None


class KeyedDerivedTable:
    """A table defined by a `TimelineSpec`. Each key is recomputed from its last row before its earliest new fact.

    Only affected buckets are rewritten. Log files are in batch order and sorted by bucket, which enables
    data skipping for the time and bucket filters.
    """

    def __init__(self, warehouse: Warehouse, name: str, spec: TimelineSpec):
        self.table = warehouse.keyed_table(name, spec.key)
        self._log = warehouse.table(f"{name}_facts")
        self._timeline = spec

    @scratch_scope()
    def add(self, facts: DataFrame, label: str = "") -> DataFrame:
        """Ingest a batch and return the updated table. Pass a `label` if the facts must not be logged twice."""
        spec = self._timeline
        logged = self._log.log(
            facts.withColumn("bucket", self.table.bucket).sortWithinPartitions(
                "bucket"
            ),
            label,
        )
        if not self.table.exists():
            return self.table.replace(spec.derive(self._log.read().drop("bucket")))
        affected_keys = self.table.touch(
            logged.groupBy(spec.key).agg(F.min(spec.fact_time).alias("earliest"))
        )
        return self.table.upsert(
            self._revised(affected_keys, facts.columns), affected_keys
        )

    def _revised(
        self, affected_keys: AffectedKeys, fact_columns: list[str]
    ) -> DataFrame:
        spec = self._timeline
        join_keys = [self._timeline.key]
        existing = self.table.rows_of(affected_keys)
        last_rows = (
            skew_join(existing, affected_keys.rows, join_keys)
            .filter(f"{spec.row_time} < earliest")
            .groupBy(*join_keys)
            .agg(
                F.max(spec.row_time).alias("restart"),
                expr("int(count(*)) - 1 AS settled"),
            )
        )
        # Periods cover all facts, so a key with no earlier period has no earlier fact. This does not hold for events.
        restart_expr = (
            "restart" if spec.are_events else "coalesce(restart, earliest) AS restart"
        )
        restart_points, metrics = materialize_with_metrics(
            skew_join(affected_keys.rows, last_rows, join_keys, "left").selectExpr(
                *join_keys, restart_expr, "settled"
            ),
            since=expr("IF(any(restart IS NULL), NULL, unix_micros(min(restart)))"),
        )
        log_df = self._log.read().filter(col("bucket").isin(affected_keys.buckets))
        if metrics["since"] is not None:
            log_df = log_df.filter(
                col(spec.fact_time) >= timestamp_micros(lit(metrics["since"]))
            )
        facts = skew_join(log_df, restart_points, join_keys).filter(
            f"restart IS NULL OR {spec.fact_time} >= restart"
        )
        recomputed = spec.derive(facts.select(fact_columns))
        if spec.numbered_by:
            sequence_number = expr(f"{spec.numbered_by} + coalesce(settled, 0)")
            recomputed = skew_join(recomputed, restart_points, join_keys).withColumn(
                spec.numbered_by, sequence_number
            )
        is_unaffected = (
            f"{spec.row_time} <= restart"
            if spec.are_events
            else f"{spec.row_time} < restart"
        )
        unaffected = skew_join(existing, restart_points, join_keys).filter(
            is_unaffected
        )
        return unaffected.select(existing.columns).union(
            recomputed.select(existing.columns)
        )


class HourlyDerivedTable:
    """A table where `derive` computes each hour's rows from the facts with that `hour_number`.

    Only affected hours are recomputed and rewritten, regardless of how long the stream has run. New facts
    may change an hour's rows but must not remove all of them.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        time_column: str,
        derive: Derivation,
    ):
        self.table = warehouse.hourly_table(name, schema, time_column)
        self._log = warehouse.table(f"{name}_facts")
        self._derive = derive

    def add(self, facts: DataFrame, label: str = "") -> None:
        """Ingest a batch. Its distinct hour numbers are collected into a filter that skips unrelated log files."""
        affected_hours = (
            self._log.log(facts, label).agg(collect_set("hour_number")).first()[0]
        )
        if affected_hours:
            affected_facts = self._log.read().filter(
                f"hour_number IN ({', '.join(map(str, affected_hours))})"
            )
            self.table.replace_hours(self._derive(affected_facts))
