"""Read and write indexed WARC archives. Records are selected in the index and fetched with byte-range reads.

Tasks access the archives through Arrow file systems (a shared mount, HDFS or an object store).
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from trackmart.llm.batches import batch_by_size, rows_of, use_small_batches
from trackmart.llm.frames import annotate, prepare_lookup_table, utf8_bytes
from trackmart.llm.warc_format import (
    decode_record,
    digest,
    encode_record,
    build_record_headers,
)
from trackmart.operators.joins import skew_join
from trackmart.sources.filesystem import Location

ARCHIVE_BYTES = 2**30
# Archive bytes per read task, maximum size of a coalesced request, and maximum gap between coalesced ranges.
SECTION_BYTES = 16 * 2**20
REQUEST_BYTES = 2 * 2**20
GAP_BYTES = 64 * 2**10
_BATCH_ROWS = 4096

_INDEX_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    base_path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write one WARC record per page (`page_id`, `url`, `html`) to a new directory and return the stored index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes a
    response record and the rest become revisit records. Rows tied on that id are all responses, and null ids sort
    last. Null html is written as an empty payload. In the record, a missing url becomes `about:blank`, and spaces
    and control characters are percent-encoded; the index keeps the original url. Other columns are ignored.

    Each task attempt writes its own files, and Spark commits only the index rows of the successful attempt, so
    a lost executor at worst leaves an orphan file that the index does not reference.
    """
    spark = pages.sparkSession
    use_small_batches(spark)
    uri = Location(spark, base_path).uri()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        utf8_bytes("html").alias("payload"),
    )
    content_hash = unhex(sha2("payload", 256))
    originals = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .select(
            content_hash.alias("content"),
            expr("IF(page_id IS NULL, NULL, struct(page_id, url)) AS page"),
        )
        .groupBy("content")
        .agg(F.min("page").alias("page"), count("*").alias("copies"))
        .where("copies > 1 AND page IS NOT NULL")
    )
    annotated = annotate(
        pages,
        prepare_lookup_table(originals, 64 + octet_length("page.url")),
        {"content": content_hash},
        lambda original: {
            "original": when(
                ~original["page"]["page_id"].eqNullSafe(col("page_id")),
                original["page"],
            )
        },
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _write_records(
            rows_of(batches, "payload"), uri, date, archive_bytes, compression_level
        )
        return (
            pa.RecordBatch.from_pylist(batch, _INDEX_SCHEMA)
            for batch in batch_by_size(entries, lambda _: 1, _BATCH_ROWS)
        )

    annotated.mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{base_path}/index")
    return read_index(spark, base_path)


def read_index(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the index: one row per record with its location, url, digest, page id and, for revisits, `original_id`."""
    index = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{base_path}/index"
    )
    return index.withColumn(
        "archive", concat(lit(f"{Location(spark, base_path).uri()}/"), "archive")
    )


def read_records(selected_entries: DataFrame, gap_bytes: int = GAP_BYTES) -> DataFrame:
    """Read the records referenced by the selected index entries. Revisit records have a null `payload`.

    Byte ranges are sorted, and those at most `gap_bytes` apart are coalesced into one request. The job fails if
    a record is corrupt or its payload digest does not match the index.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive, archive_entries in groupby(
            rows_of(batches, "archive"), lambda entry: entry["archive"]
        ):
            fs, path = FileSystem.from_uri(archive)
            with fs.open_input_file(path) as source:
                for request in coalesce_ranges(archive_entries, gap_bytes):
                    yield pa.RecordBatch.from_pylist(
                        list(_read_request(source, request)), _RECORD_SCHEMA
                    )

    ranges = selected_entries.select("archive", "offset", "length", "payload_digest")
    # Index rows are far smaller than the records they reference, so derive the task count from record bytes.
    num_tasks = (ranges.agg(F.sum("length")).first()[0] or 0) // SECTION_BYTES
    num_tasks = max(
        num_tasks, selected_entries.sparkSession.sparkContext.defaultParallelism
    )
    sections = ranges.repartition(
        num_tasks, "archive", expr(f"offset DIV {SECTION_BYTES}")
    )
    return sections.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def read_pages(selected_entries: DataFrame, index: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and `html` for the selected entries, reading each response once for all its revisits."""
    page_refs = selected_entries.select(
        "page_id", "url", coalesce("original_id", "record_id").alias("record_id")
    )
    responses = index.join(
        page_refs.select("record_id").distinct(), "record_id"
    ).dropDuplicates(["record_id"])
    payloads = read_records(responses).selectExpr(
        "record_id", "string(payload) AS html"
    )
    return skew_join(page_refs, payloads, ["record_id"]).drop("record_id")


def coalesce_ranges(
    entries: Iterable[dict], gap_bytes: int, max_bytes: int = REQUEST_BYTES
) -> Iterator[list[dict]]:
    """Group one archive's index entries into range requests. Entries must be sorted by offset."""
    request: list[dict] = []
    for entry in entries:
        if request and (
            entry["offset"] - _end_offset(request[-1]) > gap_bytes
            or _end_offset(entry) - request[0]["offset"] > max_bytes
        ):
            yield request
            request = []
        request.append(entry)
    if request:
        yield request


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _write_records(
    rows: Iterator[dict],
    base_uri: str,
    date: str,
    archive_bytes: int,
    compression_level: int,
) -> Iterator[dict]:
    """Write the rows and yield their index entries, rolling over to a new archive at the size limit."""
    fs, root = FileSystem.from_uri(base_uri)
    for first_row in rows:
        fs.create_dir(f"{root}/archives")
        archive = f"archives/{uuid.uuid4().hex}.warc.gz"
        with fs.open_output_stream(
            f"{root}/{archive}", compression=None, buffer_size=REQUEST_BYTES
        ) as sink:
            offset = 0
            for row in chain([first_row], rows):
                original = row["original"] and (
                    row["original"]["page_id"],
                    row["original"]["url"],
                )
                headers = build_record_headers(
                    row["page_id"], row["url"], row["payload"], date, original
                )
                length = sink.write(
                    encode_record(headers, row["payload"], compression_level)
                )
                yield _parse_record_metadata(headers) | {
                    "archive": archive,
                    "offset": offset,
                    "length": length,
                    "url": row["url"],
                }
                offset += length
                if offset >= archive_bytes:
                    break


def _read_request(source: pa.NativeFile, request: list[dict]) -> Iterator[dict]:
    start = request[0]["offset"]
    buffer = memoryview(source.read_at(_end_offset(request[-1]) - start, start))
    for entry in request:
        headers, payload = decode_record(
            buffer[entry["offset"] - start : _end_offset(entry) - start]
        )
        record = _parse_record_metadata(headers)
        if record["record_type"] == "response":
            record |= {"payload": payload, "payload_digest": digest(payload)}
        if record["payload_digest"] != entry["payload_digest"]:
            raise ValueError(
                f"The record at {entry['offset']} of {entry['archive']} lacks the digest in the index"
            )
        yield record


def _parse_record_metadata(headers: dict[str, str]) -> dict:
    return {
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "original_id": headers.get("WARC-Refers-To"),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
    }
