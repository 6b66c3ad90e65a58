"""Tests for WARC archives: lossless round trips, on-disk format and byte-range reads."""

import gzip
import random
import re

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, random_text, without_broadcasts
from trackmart.llm.jobs import warc_round_trip
from trackmart.llm.warc import coalesce_ranges, read_pages, read_records, write_archives
from trackmart.llm.warc_format import decode_record, digest

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages, including a body that mimics a WARC record and a URL that attempts header injection.
PAGES = [
    (5, "http://a.test/5", "<p>é😀</p>"),
    (2, "http://a.test/2", "<p>é😀</p>"),
    (2, "http://a.test/2", "<p>é😀</p>"),
    (None, "http://a.test/none", "<p>é😀</p>"),
    (None, "http://a.test/alone", "alone"),
    (7, None, None),
    (8, "", ""),
    (
        9,
        "http://a.test/é b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00",
    ),
    (10, "http://a.test/long", random_text(random.Random(0), 600_000)),
]


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    crawl_dir = tmp_path_factory.mktemp("with space") / "crawl"
    with without_broadcasts(spark):
        return crawl_dir, write_archives(
            documents(spark, PAGES, PAGE_SCHEMA), str(crawl_dir), archive_bytes=600
        )


def test_page_round_trip_is_lossless(archived):
    _, index_df = archived
    assert_rows_equal(
        read_pages(index_df, index_df),
        [(page_id, url, html or "") for page_id, url, html in PAGES],
    )
    assert_rows_equal(read_pages(index_df.filter("page_id = 5"), index_df), [PAGES[0]])


def test_archives_are_concatenated_warc_records(archived):
    crawl_dir, index_df = archived
    record_types = []
    for path in crawl_dir.glob("archives/*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            record_types += re.findall(rb"\r\nWARC-Type: (\w+)", header)
            remaining = remaining[length + 4 :]
    assert sorted(record_types) == [b"response"] * 6 + [b"revisit"] * 3
    assert index_df.select("archive").distinct().count() > 3


def test_job_reports_revisits(spark, tmp_path):
    spark.createDataFrame(PAGES[:7], PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    shared_digest = digest("<p>é😀</p>".encode())
    empty_digest = "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert_rows_equal(
        warc_round_trip(spark, str(tmp_path)),
        [
            (2, 13, shared_digest, "response", None),
            (2, 13, shared_digest, "response", None),
            (5, 13, shared_digest, "revisit", 2),
            (None, 13, shared_digest, "revisit", 2),
            (None, 5, digest(b"alone"), "response", None),
            (7, 0, empty_digest, "response", None),
            (8, 0, empty_digest, "revisit", 7),
        ],
    )


def test_reads_only_selected_records_and_detects_corruption(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(page_id, "u", "same") for page_id in range(3)], PAGE_SCHEMA
    ).coalesce(1)
    index_df = write_archives(pages_df, str(tmp_path / "crawl"), min_revisit_bytes=5)
    (archive,) = tmp_path.glob("crawl/archives/*")
    # Deliberately corrupt the middle record.
    with archive.open("r+b") as file:
        file.seek(index_df.filter("page_id = 1").first().offset + 30)
        file.write(bytes(20))
    assert_rows_equal(
        read_records(index_df.filter("page_id != 1")).selectExpr(
            "page_id", "string(payload)"
        ),
        [(0, "same"), (2, "same")],
    )
    with pytest.raises(Exception, match="Not a whole gzip member"):
        read_records(index_df).collect()
    with pytest.raises(ValueError, match="Not a WARC record"):
        decode_record(
            gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n")
        )


def test_coalesces_nearby_ranges_into_one_request():
    entries = [
        {"offset": offset, "length": 10} for offset in (0, 10, 25, 41, 51, 61, 71, 81)
    ]
    requests = coalesce_ranges(entries, gap_bytes=5, max_bytes=40)
    assert [[entry["offset"] for entry in request] for request in requests] == [
        [0, 10, 25],
        [41, 51, 61, 71],
        [81],
    ]


def test_empty_table(spark, tmp_path):
    assert read_records(
        write_archives(documents(spark, [], PAGE_SCHEMA), str(tmp_path / "crawl"))
    ).isEmpty()
