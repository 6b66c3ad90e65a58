"""Read inputs as streams and run streaming queries until all available data is processed."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from trackmart.sources.filesystem import Location
from trackmart.sources.folders import read_lines_with_location
from trackmart.sources.inputs import SCHEMAS, resolve_input_path, read_input
from trackmart.sources.scratch import scratch_scope
from trackmart.sources.warehouse import Warehouse

MAX_FILES_SETTING = "spark.trackmart.maxFilesPerBatch"
DEFAULT_MAX_FILES = 2_000
MIN_BATCHES = 3

_ARRIVAL_ORDER_COLUMNS = {
    "export_lines": ["file_name", "line_no"],
    "playlist_pages": ["landed_at", "page_id"],
    "album_details": ["lookup_id"],
}
_BYTES_PER_REPLAY_FILE = 512 * 1024


def read_input_stream(data_dir: str, name: str, warehouse: Warehouse) -> DataFrame:
    """Read an input as a stream with its declared schema. CSV files are read with `read_lines_with_location`.

    A directory is streamed in place, and each run picks up its new files. A backlog is committed in
    several batches of at most `spark.trackmart.maxFilesPerBatch` files, so an interruption loses little work.
    A single Parquet file cannot grow, so it is range-partitioned into several files and replayed instead.
    """
    spark = warehouse.spark
    path = resolve_input_path(spark, data_dir, name)
    is_parquet = path.endswith(".parquet")
    if not Location(spark, path).is_folder():
        path = _get_or_create_replay_dir(
            data_dir, name, Location(spark, path).size(), warehouse
        )
    max_files = int(spark.conf.get(MAX_FILES_SETTING, str(DEFAULT_MAX_FILES)))
    files_per_trigger = min(
        max(Location(spark, path).data_file_count() // MIN_BATCHES, 1), max_files
    )
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_trigger)
    if is_parquet:
        return reader.schema(SCHEMAS[name]).parquet(path)
    if name == "export_lines":
        return read_lines_with_location(spark, reader, path)
    return (
        reader.schema(SCHEMAS[name]).options(timeZone="UTC", mode="FAILFAST").json(path)
    )


def _get_or_create_replay_dir(
    data_dir: str, name: str, size_bytes: int, warehouse: Warehouse
) -> str:
    """Return the input's replay directory. Its files are written only once, or a resumed stream would reprocess them."""
    replay = warehouse.table(f"{name}_replay")
    if not replay.exists():
        parallelism = warehouse.spark.sparkContext.defaultParallelism
        num_files = MIN_BATCHES * min(
            math.ceil(size_bytes / MIN_BATCHES / _BYTES_PER_REPLAY_FILE), parallelism
        )
        replay.replace(
            read_input(warehouse.spark, data_dir, name).repartitionByRange(
                num_files, *_ARRIVAL_ORDER_COLUMNS[name]
            )
        )
    return replay.folders()[0]


def catch_up(
    stream: DataFrame,
    name: str,
    warehouse: Warehouse,
    write_batch: Callable[[DataFrame, str], object],
) -> None:
    """Call `write_batch(batch, label)` on all data that has arrived since the last run, then stop.

    Progress and state are checkpointed in the warehouse under `name`. After an interruption, the unfinished
    batch is retried with the same rows and label, which lets tables skip writes they have already committed.
    A streaming aggregation emits the groups that the batch updated. If no file has ever arrived, an empty
    batch is written so that the tables exist. Scratch files are deleted after each batch.
    """
    write_batch = scratch_scope()(write_batch)
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.path("checkpoints", name))
        .foreachBatch(lambda batch, batch_id: write_batch(batch, f"{name}.{batch_id}"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not Location(
        warehouse.spark, warehouse.path("checkpoints", name, "commits")
    ).data_file_count():
        write_batch(warehouse.spark.createDataFrame([], stream.schema), f"{name}.empty")
