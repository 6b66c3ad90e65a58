"""Tests for the batch size limits that bound per-task memory usage."""

import pyarrow as pa

from trackmart.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    iter_slices,
    use_small_batches,
)


def test_slices_cover_all_rows_and_isolate_oversized_text():
    texts = pa.array(["aa", None, "é", "a" * 9, "", "aaaa"])
    assert list(iter_slices(texts, max_bytes=4)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    use_small_batches(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == str(BATCH_BYTES)
    session.conf.set(BATCH_BYTES_SETTING, "1000")
    use_small_batches(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "1000"
