"""Helpers that split Arrow batches by byte size, so that a task's memory usage does not depend on text length."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 2 * 2**20
SLICE_ROWS = 2048
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few MB, unless the session already sets a limit.

    The default batch is 10,000 documents, held off-heap by both the executor and its Python worker.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with at most `max_bytes` of text. An oversized text gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(end_offsets):
        byte_limit_stop = np.searchsorted(
            end_offsets,
            (end_offsets[start - 1] if start else 0) + max_bytes,
            side="right",
        )
        stop = int(np.clip(byte_limit_stop, start + 1, start + SLICE_ROWS))
        yield slice(start, stop)
        start = stop


def iter_text_chunks(batches: Iterable[pa.Array]) -> Iterator[list]:
    """Yield the batches' values in order, as lists of bounded size."""
    for texts in batches:
        for row_slice in iter_slices(texts):
            yield texts[row_slice].to_pylist()


def rows_of(batches: Iterable[pa.RecordBatch], largest_column: str) -> Iterator[dict]:
    """Yield the batches' rows as dicts, converting them in slices bounded by the byte size of `largest_column`."""
    for batch in batches:
        for row_slice in iter_slices(batch[largest_column]):
            yield from batch[row_slice].to_pylist()


def batch_by_size(
    items: Iterable, size_fn: Callable[[Any], int], target_size: int
) -> Iterator[list]:
    """Group items into batches, yielding each as soon as its total size reaches `target_size`."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
