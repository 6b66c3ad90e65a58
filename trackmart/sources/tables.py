"""Parquet tables with atomic commits, so that an interrupted write leaves the table unchanged.

Spark's overwrite mode clears a directory before writing, so a failure would lose the existing rows. Every
write therefore goes to an inactive directory and then commits a small manifest listing the active ones.
A DataFrame read from a table stays valid across one write, so new rows can be computed from the existing
ones. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Collection, Iterable
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from trackmart.functions.times import format_hour_partition
from trackmart.operators.joins import skew_join
from trackmart.sources.filesystem import Location
from trackmart.sources.scratch import materialize_with_metrics

# `Table.log` compacts the latest segments once this many are in the same tier.
LOG_FAN_IN = 8
# Used when the session sets no codec. Spark's default, Snappy, compresses IDs poorly.
DEFAULT_CODEC = "zstd"

_SIDES = ("blue", "green")


@dataclass(frozen=True)
class _Manifest:
    """Table metadata: either `segments` (directory, label, tier) or `parts` (partition -> active blue/green side)."""

    number: int = 0
    schema: dict | None = None
    label: str = ""
    segments: list = field(default_factory=list)
    parts: dict[str, str] = field(default_factory=dict)
    buckets: int | None = None


class Table:
    """A table that supports full overwrites and appends."""

    def __init__(self, spark: SparkSession, path: str, view_name: str | None = None):
        self.spark = spark
        self.path = path
        self._view_name = view_name

    def exists(self) -> bool:
        return self._manifest().number > 0

    def holds(self, label: str) -> bool:
        """Return whether `label` matches the latest commit or an uncompacted append. An empty label never matches."""
        manifest = self._manifest()
        return bool(label) and label in (
            manifest.label,
            *(segment_label for _, segment_label, _ in manifest.segments),
        )

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the active Parquet directories, optionally pruned to `partitions`. Segments are always included."""
        manifest = self._existing_manifest()
        selected = [
            (name, side)
            for name, side in manifest.parts.items()
            if partitions is None or name in partitions
        ]
        segment_paths = [
            f"{self.path}/{segment_dir}" for segment_dir, _, _ in manifest.segments
        ]
        return segment_paths + [
            f"{self.path}/parts/part={name}/side={side}" for name, side in selected
        ]

    def read(self) -> DataFrame:
        return self._read(self.folders())

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with `rows` and return its new contents."""
        return self._add_segment(rows, [], label)

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append `rows` without rewriting existing files, and return the appended rows as stored.

        A labeled append is idempotent: a retry returns the rows from the original write.
        """
        manifest = self._manifest()
        if manifest.parts:
            raise ValueError(
                f"{self.path} is divided into parts and cannot be appended to"
            )
        for segment_dir, segment_label, _ in manifest.segments:
            if label and label == segment_label:
                return self._read([f"{self.path}/{segment_dir}"])
        return self._add_segment(rows, manifest.segments, label)

    def log(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append a batch, with tiered compaction of earlier segments. Only the latest batch is safe to retry.

        After n batches there are O(log n) segments, and each row has been rewritten O(log n) times.
        """
        while not self.holds(label):
            segments = self._manifest().segments
            latest_segments = segments[-LOG_FAN_IN:]
            if (
                len(latest_segments) < LOG_FAN_IN
                or len({tier for _, _, tier in latest_segments}) > 1
            ):
                break
            compacted_df = self._read(
                f"{self.path}/{segment_dir}" for segment_dir, _, _ in latest_segments
            )
            self._add_segment(
                compacted_df, segments[:-LOG_FAN_IN], "", tier=latest_segments[0][2] + 1
            )
        return self.append(rows, label)

    def _manifest(self) -> _Manifest:
        """Return the newer of the two manifests, skipping any left as invalid JSON by an interrupted write."""
        manifests = [_Manifest()]
        for side in _SIDES:
            if (file := self._manifest_file(side)).exists():
                with suppress(json.JSONDecodeError):
                    manifests.append(_Manifest(**json.loads(file.read_text())))
        return max(manifests, key=lambda manifest: manifest.number)

    def _existing_manifest(self) -> _Manifest:
        if not (manifest := self._manifest()).number:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return manifest

    def _manifest_file(self, side: str) -> Location:
        return Location(self.spark, f"{self.path}/_manifest-{side}.json")

    def _read(self, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(
            StructType.fromJson(self._existing_manifest().schema)
        ).parquet(*paths)

    def _add_segment(
        self, rows: DataFrame, kept: list, label: str, tier: int = 0
    ) -> DataFrame:
        manifest = self._manifest()
        active_dirs = {segment_dir for segment_dir, _, _ in manifest.segments}
        segment_dir = next(
            name for index in count() if (name := f"rows-{index}") not in active_dirs
        )
        codec = self.spark.conf.get(
            "spark.sql.parquet.compression.codec", DEFAULT_CODEC
        )
        rows.write.mode("overwrite").parquet(
            f"{self.path}/{segment_dir}", compression=codec
        )
        self._commit(
            _Manifest(
                manifest.number + 1,
                rows.schema.jsonValue(),
                label,
                [*kept, (segment_dir, label, tier)],
            )
        )
        return self.spark.read.schema(rows.schema).parquet(f"{self.path}/{segment_dir}")

    def _replace_parts(
        self,
        rows: DataFrame,
        partition_expr: Column,
        kept: dict[str, str],
        label: str = "",
        buckets: int | None = None,
    ) -> None:
        """Overwrite the partitions present in `rows`. Other partitions are retained only if listed in `kept`."""
        manifest = self._manifest()
        observation = Observation()
        blue_partitions = [
            name for name, side in manifest.parts.items() if side == _SIDES[0]
        ]
        inactive_side = when(col("part").isin(blue_partitions), _SIDES[1]).otherwise(
            _SIDES[0]
        )
        (
            rows.withColumn("part", partition_expr)
            .withColumn("side", inactive_side)
            .observe(observation, collect_set("part").alias("parts"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("part", "side")
            .parquet(f"{self.path}/parts")
        )
        partitions = kept | {
            name: _SIDES[manifest.parts.get(name) == _SIDES[0]]
            for name in observation.get["parts"]
        }
        self._commit(
            _Manifest(
                manifest.number + 1,
                rows.schema.jsonValue(),
                label,
                [],
                partitions,
                buckets,
            )
        )

    def _commit(self, manifest: _Manifest) -> None:
        self._manifest_file(_SIDES[manifest.number % 2]).write_text(
            json.dumps(asdict(manifest))
        )
        if self._view_name:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self._view_name} AS {self._current_rows_sql(manifest)}"
            )

    def _current_rows_sql(self, manifest: _Manifest) -> str:
        if relative_paths := ",".join(
            path.removeprefix(f"{self.path}/") for path in self.folders()
        ):
            return f"SELECT * FROM parquet.`{self.path}/{{{relative_paths}}}`"
        schema = StructType.fromJson(manifest.schema)
        null_columns = ", ".join(
            f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in schema
        )
        return f"SELECT {null_columns} WHERE false"


class HourlyTable(Table):
    """A table partitioned by the UTC hour of a timestamp column, with partition-level overwrites."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        view_name: str | None,
        schema: str,
        time_column: str,
    ):
        super().__init__(spark, path, view_name)
        self._columns = StructType.fromDDL(schema)
        self._hour = format_hour_partition(time_column)

    def replace_hours(self, rows: DataFrame, emptied: Collection[str] = ()) -> None:
        """Replace the hours that occur in `rows`, and the `emptied` ones, like '2025-04-30T18', even if they do not.

        The rebalancing cuts a large hour into several files and keeps a small one in a single file.
        """
        rebalanced_df = rows.select(
            *self._columns.fieldNames(), self._hour.alias("part")
        ).hint("rebalance", "part")
        retained_partitions = {
            hour: side
            for hour, side in self._manifest().parts.items()
            if hour not in emptied
        }
        self._replace_parts(rebalanced_df.drop("part"), self._hour, retained_partitions)

    def read(self) -> DataFrame:
        return (
            super().read()
            if self.exists()
            else self.spark.createDataFrame([], self._columns)
        )


@dataclass(frozen=True)
class AffectedKeys:
    """A materialized DataFrame with the keys affected by a batch, and the buckets they hash to."""

    rows: DataFrame
    buckets: list[str]


class KeyedTable(Table):
    """A table hash-bucketed by `key`. Updates read and rewrite only the affected buckets.

    The bucket count is fixed by the first write. Null is treated as a regular key value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        view_name: str | None,
        key: str,
        buckets: int,
    ):
        super().__init__(spark, path, view_name)
        self.key = key
        self._buckets = self._manifest().buckets or buckets
        self.bucket = pmod(xxhash64(key), lit(self._buckets)).cast("string")

    def touch(self, rows: DataFrame) -> AffectedKeys:
        """Materialize keyed rows so that Spark knows their size and can broadcast a small batch; collect their buckets."""
        materialized_df, metrics = materialize_with_metrics(
            rows, buckets=collect_set(self.bucket)
        )
        return AffectedKeys(materialized_df, metrics["buckets"])

    def rows_of(self, affected_keys: AffectedKeys) -> DataFrame:
        """Return the existing rows for the affected keys."""
        return self._in_buckets(affected_keys, "left_semi")

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        self._replace_parts(
            self._by_bucket(rows), self.bucket, {}, label, self._buckets
        )
        return self.read()

    def upsert(
        self, rows: DataFrame, affected_keys: AffectedKeys, label: str = ""
    ) -> DataFrame:
        """Replace all rows for the affected keys and return the table. `rows` must not contain any other keys."""
        if not self.exists():
            return self.replace(rows, label)
        updated_df = self._in_buckets(affected_keys, "left_anti").unionByName(
            self._by_bucket(rows)
        )
        retained = {
            bucket: side
            for bucket, side in self._manifest().parts.items()
            if bucket not in affected_keys.buckets
        }
        self._replace_parts(updated_df, self.bucket, retained, label, self._buckets)
        return self.read()

    def merge(
        self,
        batch: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        label: str = "",
    ) -> DataFrame:
        """Apply `merge_fn` to the batch and the existing rows for its keys, upsert the result and return the table."""
        if not self.exists():
            return self.replace(merge_fn(batch), label)
        affected_keys = self.touch(merge_fn(batch))
        return self.upsert(
            merge_fn(affected_keys.rows.unionByName(self.rows_of(affected_keys))),
            affected_keys,
            label,
        )

    def _in_buckets(self, affected_keys: AffectedKeys, how: str) -> DataFrame:
        existing_df = self._read(self.folders(affected_keys.buckets))
        return skew_join(
            existing_df, affected_keys.rows.select(self.key), [self.key], how
        )

    def _by_bucket(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("part", self.bucket).hint("rebalance", "part").drop("part")
        )
