"""Test substring deduplication against a brute-force reference, and suffix sorting against Python's sort."""

import random
import re

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_preserves_extra_columns,
    documents,
    apply_random_edits,
    random_text,
    without_broadcasts,
)
from trackmart.llm.pieces import CHUNK_BYTES, ROUTE, Pieces
from trackmart.llm.substring_dedup import (
    _find_bucket_duplicates,
    _partition_pieces,
    _find_hot_anchors,
    dedup_substrings,
)
from trackmart.llm.suffix_sort import sort_suffixes


def brute_force(rows, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for offset in range(len(text) - width + 1):
            min_doc_id_by_window.setdefault(text[offset : offset + width], doc_id)
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - width + 1 if doc_id is not None else 0):
            if min_doc_id_by_window[text[offset : offset + width]] < doc_id:
                removal_mask[offset : offset + width] = b"x" * width
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], retained_bytes


@pytest.mark.parametrize(
    ("length", "shallow_depth"), [(50, 16), (50, 0), (24, 24), (5, 16)]
)
def test_suffixes_are_sorted_within_their_buckets(length, shallow_depth):
    rng = random.Random(length)
    base_bytes = bytes(rng.choices([0, 1, 255], k=200))
    text = b"".join(
        base_bytes[rng.randrange(150) :] + bytes([rng.randrange(256)])
        for _ in range(30)
    ) + bytes(300)
    count = len(text) - length + 1
    suffixes = np.arange(count)
    is_bucket_start = np.isin(np.arange(count), [0, 1, 1000])
    sort_suffixes(
        np.frombuffer(text, np.uint8), suffixes, is_bucket_start, length, shallow_depth
    )
    sort_keys = [
        (offset >= 1, offset >= 1000, text[offset : offset + length])
        for offset in suffixes.tolist()
    ]
    assert sorted(suffixes) == list(range(count)) and sort_keys == sorted(sort_keys)
    assert is_bucket_start.tolist() == [True] + [
        a != b for a, b in zip(sort_keys, sort_keys[1:])
    ]


@pytest.mark.parametrize(
    ("width", "bucket_bytes", "fan_out"),
    [(50, 2**22, 99), (50, 2000, 4), (17, 2000, 99), (33, 9000, 4)],
)
def test_matches_brute_force(spark, width, bucket_bytes, fan_out):
    rng = random.Random(bucket_bytes + width)
    passages = [
        random_text(rng, 40),
        "é😀" * 30,
        "a" * 120,
        "\x00" * 70,
        *(random_text(rng, 30)[:size] for size in (49, 50, 51)),
    ]

    def generate_fragment():
        passage = rng.choice(passages)
        return rng.choice(
            [
                passage,
                passage[rng.randrange(40) :],
                apply_random_edits(rng, passage, 2),
                random_text(rng, 9),
            ]
        )

    rows = [
        (i * 10**15, "".join(generate_fragment() for _ in range(rng.randrange(6))))
        for i in range(-150, 150)
    ]
    rng.shuffle(rows)
    rows += [
        rows[0],
        (rows[1][0], f"other {passages[0]}"),
        (None, passages[0]),
        (1, None),
        (2, ""),
        (2**63 - 1, "a" * 50),
    ]
    with without_broadcasts(spark):
        result_df = dedup_substrings(
            documents(spark, rows), width, bucket_bytes, fan_out
        )
        assert_rows_equal(
            result_df.select("doc_id", "removed", "kept"),
            list(brute_force(rows, width)),
        )


def test_finds_duplicates_across_chunk_boundaries(spark):
    text = random_text(random.Random(0), 120_000, 10**6)
    start = CHUNK_BYTES - 25
    rows = [(1, text[start : start + 50]), (2, text), (3, f"<{text}>")]
    result_rows = dedup_substrings(documents(spark, rows)).collect()
    assert_preserves_extra_columns(result_rows)
    assert {row.doc_id: row.removed for row in result_rows} == {
        1: [],
        2: [(start, start + 50)],
        3: [(1, len(text) + 1)],
    }


def test_repetitive_text_is_sorted_in_bounded_batches(spark, monkeypatch):
    rows = [
        (1, "spam " * 12),
        (2, "x" + "spam " * 100_000 + "a" * 100_000),
        (3, "a" * 50),
    ]
    result_df = dedup_substrings(
        documents(spark, rows), bucket_bytes=100_000, max_fan_out=3
    )
    assert_rows_equal(
        result_df.select("doc_id", "removed"),
        [(1, []), (2, [(1, 500_001)]), (3, [(0, 50)])],
    )

    batches = [
        Pieces.cut(
            [text.encode()], np.array([[doc_id, 0, 0]]), 50, np.zeros(0, np.uint64)
        )
        for doc_id, text in rows[1:]
    ]
    monkeypatch.setattr(Pieces, "repeats", lambda pieces: len(pieces.rows))
    batch_sizes = list(
        _find_bucket_duplicates(
            (
                block
                for block in _partition_pieces(batches, 0, 1)
                if not block["is_settled"]
            ),
            50,
        )
    )
    assert sum(batch_sizes) > 190_000 and max(batch_sizes) < 35_000


def test_hot_anchor_detection_reduces_skew(spark):
    rng = random.Random(0)
    texts = [
        f"{random_text(rng, 6)} one phrase that every document has {random_text(rng, 6)}".encode()
        for _ in range(600)
    ]
    docs_df = spark.createDataFrame(
        [(doc_id, 0, text) for doc_id, text in enumerate(texts)],
        "doc_id long, version long, text binary",
    )

    def get_max_pieces_per_key(hot_anchors):
        routing_keys = Pieces.cut(
            texts, np.zeros((600, 3), np.int64), 50, hot_anchors
        ).facts[ROUTE]
        return np.unique(routing_keys, return_counts=True)[1].max()

    assert get_max_pieces_per_key(np.zeros(0, np.uint64)) > 300
    assert (
        get_max_pieces_per_key(_find_hot_anchors(docs_df, 50, bucket_bytes=2000)) < 150
    )


def test_empty_table(spark):
    assert dedup_substrings(documents(spark, [])).isEmpty()
