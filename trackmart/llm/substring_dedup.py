"""Remove substrings that already occur in an earlier document, using a bucketed suffix array.

A single suffix array would need random access to the whole corpus. Instead, texts are split into pieces so that
suffixes with the same prefix land in the same bucket (see `pieces`), and each bucket is sorted independently
(see `suffix_sort`). Hashes are used only for bucketing; substrings are compared byte for byte.

Pieces are shuffled in compressed blocks, one per bucket. With very many buckets, each block would hold only a
piece or two, so a large corpus is partitioned in two or more levels. Each level drops later duplicates among its
pieces, so a substring shared by a third of all documents reaches its bucket only a few thousand times.
Pieces that repeat heavily within one text (`is_echo`) are shuffled separately and sorted in bounded batches.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    expr,
    length,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from trackmart.llm.batches import (
    SLICE_BYTES,
    batch_by_size,
    rows_of,
    iter_slices,
    use_small_batches,
)
from trackmart.llm.frames import (
    annotate,
    prepare_lookup_table,
    share,
    unique_column_name,
    utf8_bytes,
    with_struct_fields,
)
from trackmart.llm.pieces import (
    ANCHOR_BYTES,
    CHUNK_BYTES,
    DOC_ID,
    ROUTE,
    Pieces,
    merged_spans,
)
from trackmart.operators.pairs import get_task_count
from trackmart.sources.scratch import materialize_with_metrics, release

# Target bytes of input text per bucket.
BUCKET_BYTES = 4 * 2**20
# Number of pieces a task partitions per batch, and the maximum fan-out of each batch.
PARTITION_BATCH_PIECES = 400_000
MAX_FAN_OUT = 2**14
# An anchor is hot if it would fill this fraction of a bucket. Detection is sampled, which affects only load balance.
HOT_ANCHOR_FRACTION = 0.25
MAX_HOT_ANCHORS = 2**20
_HOT_SAMPLE_COUNT = 64
_UNPACK_BATCH_PIECES = 2**14

_BLOCK_SORT_KEYS = ("bucket", "is_settled", "is_echo")
_BLOCK_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "is_settled": pa.bool_(),
        "is_echo": pa.bool_(),
        "pieces": pa.int32(),
        "facts": pa.binary(),
        "bytes": pa.binary(),
    }
)
_SPAN_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("doc_id", "version", "start", "end")}
)
_RESULT_TYPE = pa.struct(
    {
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def dedup_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    bucket_bytes: int = BUCKET_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return the documents with maximal `removed` spans (zero-based start and end byte offsets) and `kept` bytes.

    A byte is removed if it lies in a UTF-8 substring of `min_bytes` bytes that also occurs in the original text
    of a document with a smaller id. Repeats within a document are kept. A span boundary may split a multibyte
    character, so `kept` is binary.

    Null text is treated as empty. Rows with a null id are left intact and do not affect other rows. Rows that
    share an id do not affect each other, and each is deduplicated based on its own text.
    """
    if min_bytes <= ANCHOR_BYTES:
        raise ValueError(f"min_bytes must exceed {ANCHOR_BYTES}")
    use_small_batches(docs.sparkSession)
    version_col = unique_column_name(docs, "version")
    docs, total_bytes = _with_versions(docs, version_col)
    texts = docs.select(
        col("doc_id").cast("long"),
        col(version_col).alias("version"),
        utf8_bytes().alias("text"),
    )
    spans = _find_duplicate_spans(
        texts.where("doc_id IS NOT NULL"),
        total_bytes,
        min_bytes,
        bucket_bytes,
        max_fan_out,
    )
    bounds = spans.groupBy("doc_id", "version").agg(
        expr("collect_list(shiftleft(start, 32) + end) AS bounds")
    )

    @arrow_udf("binary")
    def merge_bounds(packed_bounds: pa.Array) -> pa.Array:
        rows = packed_bounds.value_parent_indices().to_numpy()
        rows, _, *runs = merged_spans(
            np.array(
                [rows, rows, *np.divmod(packed_bounds.flatten().to_numpy(), 2**32)]
            )
        )
        runs_by_row = np.split(
            np.array(runs, np.int32).T, np.flatnonzero(np.diff(rows)) + 1
        )
        return pa.array([row_runs.tobytes() for row_runs in runs_by_row], pa.binary())

    @arrow_udf("removed array<struct<start: long, end: long>>, kept binary")
    def apply_removals(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch_texts, runs in batches:
            for rows in iter_slices(batch_texts):
                yield pa.array(
                    list(
                        map(
                            _remove_spans,
                            batch_texts[rows].to_pylist(),
                            runs[rows].to_pylist(),
                        )
                    ),
                    _RESULT_TYPE,
                )

    removals = prepare_lookup_table(
        bounds.select("doc_id", "version", merge_bounds("bounds").alias("runs")),
        length("runs"),
    )
    join_keys = {"doc_id": col("doc_id"), "version": col(version_col)}
    annotated = annotate(
        docs, removals, join_keys, lambda removal: {version_col: removal["runs"]}
    )
    return with_struct_fields(
        annotated, apply_removals.asNondeterministic()(utf8_bytes(), version_col)
    ).drop(version_col)


def _with_versions(docs: DataFrame, version_col: str) -> tuple[DataFrame, int]:
    """Return the documents with a version column that distinguishes texts sharing an id, and the total text bytes.

    The version is 0 for ids with a single distinct text, which adds no overhead to a compressed block.
    """
    id_stats, metrics = materialize_with_metrics(
        docs.select(
            "doc_id",
            xxhash64("text").alias("hash"),
            octet_length("text").alias("bytes"),
        )
        .groupBy("doc_id")
        .agg(
            (F.min("hash") < F.max("hash")).alias("is_shared"),
            F.sum("bytes").alias("bytes"),
        ),
        bytes=F.sum("bytes"),
    )

    def build_version_column(shared_id: Column) -> dict[str, Column]:
        return {version_col: when(shared_id.isNull(), 0).otherwise(xxhash64("text"))}

    shared_ids = prepare_lookup_table(id_stats.where("is_shared").select("doc_id"))
    release(id_stats)
    return (
        annotate(docs, shared_ids, {"doc_id": col("doc_id")}, build_version_column),
        metrics["bytes"] or 0,
    )


def _find_duplicate_spans(
    texts: DataFrame, total_bytes: int, width: int, bucket_bytes: int, max_fan_out: int
) -> DataFrame:
    spark = texts.sparkSession
    block_schema = from_arrow_schema(_BLOCK_SCHEMA)
    num_buckets = max(1, math.ceil(total_bytes / bucket_bytes))
    num_levels = max(1, math.ceil(math.log(num_buckets, max_fan_out)))
    fan_out = math.ceil(num_buckets ** (1 / num_levels))
    num_tasks = get_task_count(spark, num_buckets)
    load_hot_anchors = share(spark, _find_hot_anchors(texts, width, bucket_bytes))

    def truncate_routes(pieces: Pieces) -> Pieces:
        pieces.facts[ROUTE] %= fan_out**num_levels
        return pieces

    def partition_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _partition_pieces(
                map(
                    truncate_routes,
                    _split_into_pieces(batches, width, load_hot_anchors()),
                ),
                0,
                fan_out,
            )
        )

    def repartition_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (bucket, is_settled), blocks in _group_blocks_by_bucket(batches):
            yield from _to_record_batches(
                blocks
                if is_settled
                else _partition_pieces(
                    _iter_piece_batches(blocks, width), bucket, fan_out
                )
            )

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, is_settled), blocks in _group_blocks_by_bucket(batches):
            resolved_spans = (
                np.frombuffer(block["bytes"], np.int64).reshape(4, -1)
                for block in blocks
            )
            for spans in (
                resolved_spans
                if is_settled
                else map(merged_spans, _find_bucket_duplicates(blocks, width))
            ):
                yield pa.record_batch(list(spans), _SPAN_SCHEMA)

    # Block contents depend on row order. Sort each partition so that a retried task emits identical blocks.
    blocks = texts.sortWithinPartitions("doc_id", "version").mapInArrow(
        partition_texts, block_schema
    )
    for level in range(1, num_levels):
        salt = pmod(xxhash64("bytes"), lit(math.ceil(4 * num_tasks / fan_out**level)))
        blocks = blocks.repartition(num_tasks, "bucket", salt).sortWithinPartitions(
            *_BLOCK_SORT_KEYS, "facts", "bytes"
        )
        blocks = blocks.mapInArrow(repartition_blocks, block_schema)
    blocks = blocks.repartitionById(
        num_tasks, pmod("bucket", lit(num_tasks)).cast("int")
    )
    return blocks.sortWithinPartitions(*_BLOCK_SORT_KEYS).mapInArrow(
        find_spans, from_arrow_schema(_SPAN_SCHEMA)
    )


def _find_hot_anchors(texts: DataFrame, width: int, bucket_bytes: int) -> np.ndarray:
    """Return the sorted hashes of anchors with a high document frequency."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in _split_into_pieces(batches, width, np.zeros(0, np.uint64)):
            yield pa.record_batch(
                {"anchor": pieces.facts[ROUTE], "doc_id": pieces.facts[DOC_ID]}
            )

    pieces_per_bucket = bucket_bytes / ((width - ANCHOR_BYTES + 2) / 2)
    sample = texts.sample(
        min(1.0, _HOT_SAMPLE_COUNT / (HOT_ANCHOR_FRACTION * pieces_per_bucket)), seed=0
    )
    counts = (
        sample.mapInArrow(extract_anchors, "anchor long, doc_id long")
        .distinct()
        .groupBy("anchor")
        .count()
    )
    hot_anchors = (
        counts.where(col("count") >= _HOT_SAMPLE_COUNT)
        .orderBy(desc("count"))
        .limit(MAX_HOT_ANCHORS)
    )
    return np.sort(hot_anchors.toArrow()["anchor"].to_numpy().astype(np.uint64))


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], width: int, hot_anchors: np.ndarray
) -> Iterator[Pieces]:
    """Yield pieces in small batches, splitting long texts into overlapping chunks and skipping repeated rows."""
    chunks = (
        (
            row["text"][offset : offset + CHUNK_BYTES + width - 1],
            (row["doc_id"], row["version"], offset),
        )
        for row in (
            next(group)
            for _, group in groupby(
                rows_of(batches, "text"), itemgetter("doc_id", "version")
            )
        )
        for offset in range(0, len(row["text"]) - width + 1, CHUNK_BYTES)
    )
    for chunk_batch in batch_by_size(chunks, lambda chunk: len(chunk[0]), CHUNK_BYTES):
        chunk_texts, origins = zip(*chunk_batch)
        yield Pieces.cut(chunk_texts, np.array(origins), width, hot_anchors)


def _partition_pieces(
    piece_batches: Iterable[Pieces], bucket: int, fan_out: int
) -> Iterator[dict]:
    """Partition a bucket's pieces into blocks, consuming the last base-`fan_out` digit of each routing key.

    Pieces that duplicate an earlier document's piece are dropped, and their spans are emitted in `is_settled` blocks.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    for buffered in batch_by_size(
        piece_batches, lambda batch: len(batch.rows), PARTITION_BATCH_PIECES
    ):
        pieces = Pieces.joined(buffered)
        buffered.clear()
        is_duplicate, is_echo = pieces.copies()
        if is_duplicate.any():
            resolved_spans = merged_spans(pieces.spans()[:, is_duplicate]).tobytes()
            yield {
                "bucket": zlib.crc32(resolved_spans),
                "is_settled": True,
                "bytes": resolved_spans,
            }
        pieces.facts[ROUTE], digits = np.divmod(pieces.facts[ROUTE], fan_out)
        block_keys = 2 * digits + is_echo
        remaining = np.flatnonzero(~is_duplicate)
        remaining = remaining[np.argsort(block_keys[remaining], kind="stable")]
        is_block_start = np.diff(block_keys[remaining], prepend=0) != 0
        is_block_start[::_UNPACK_BATCH_PIECES] = True
        for indices in np.split(remaining, np.flatnonzero(is_block_start)[1:]):
            sort_key = (
                bucket * fan_out + int(digits[indices[0]]),
                False,
                bool(is_echo[indices[0]]),
            )
            yield dict(
                zip(
                    _BLOCK_SCHEMA.names,
                    (*sort_key, len(indices), *pieces[indices].packed(compressor)),
                )
            )
        del pieces


def _find_bucket_duplicates(blocks: Iterable[dict], width: int) -> Iterator[np.ndarray]:
    """Yield the duplicate spans in one bucket. Blocks with `is_echo` set must come last."""
    for is_echo, block_group in groupby(blocks, itemgetter("is_echo")):
        if not is_echo:
            originals = _unpack_blocks(block_group, width)
            yield originals.repeats()
            continue
        anchors = originals.anchors()
        for self_repeats in _iter_piece_batches(block_group, width):
            yield Pieces.joined(
                [
                    originals[np.isin(anchors, np.unique(self_repeats.anchors()))],
                    self_repeats,
                ]
            ).repeats()


def _group_blocks_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], Iterator[dict]]]:
    return groupby(rows_of(batches, "bytes"), itemgetter("bucket", "is_settled"))


def _iter_piece_batches(blocks: Iterable[dict], width: int) -> Iterator[Pieces]:
    return (
        _unpack_blocks(batch, width)
        for batch in batch_by_size(blocks, itemgetter("pieces"), _UNPACK_BATCH_PIECES)
    )


def _unpack_blocks(blocks: Iterable[dict], width: int) -> Pieces:
    return Pieces.unpacked(*zip(*map(itemgetter("facts", "bytes"), blocks)), width)


def _to_record_batches(blocks: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    for batch in batch_by_size(blocks, lambda block: len(block["bytes"]), SLICE_BYTES):
        yield pa.RecordBatch.from_pylist(batch, _BLOCK_SCHEMA)


def _remove_spans(
    text: bytes, runs: bytes | None
) -> tuple[list[tuple[int, int]], bytes]:
    bounds = np.frombuffer(runs or b"", np.int32).tolist()
    retained_spans = zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
    return list(zip(bounds[::2], bounds[1::2])), b"".join(
        text[start:end] for start, end in retained_spans
    )
