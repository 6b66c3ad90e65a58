"""Test the jobs on the sample tables against SQL or brute-force reference implementations."""

from hashlib import sha256

import duckdb
import pytest

from tests.compare import assert_rows_equal
from tests.llm import test_line_dedup, test_minhash, test_substring_dedup
from trackmart.llm import jobs
from trackmart.llm.inputs import read_table
from trackmart.sql_text import sql_text


@pytest.fixture(scope="module")
def rows(spark, small_data):
    return [
        tuple(row)
        for row in read_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    ]


def test_secret_assignment_span_starts_at_key_name(spark, tmp_path):
    # These are fake credentials used only for this test.
    cases = [
        ('😀 "Api_Key" : "made-up"', (1, 0, 0), "assign:3:22"),
        ("token=" + "0f" * 12, (1, 0, 1), "assign:0:30,hex:6:30"),
        ("password=short", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    docs = spark.createDataFrame(
        [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)],
        "doc_id long, text string",
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        jobs.secret_scan(spark, str(tmp_path)),
        [
            (doc_id, *counts, sha256(spans.encode()).hexdigest(), spans)
            for doc_id, (_, counts, spans) in enumerate(cases)
        ],
    )


def test_line_dedup_matches_brute_force(spark, small_data, rows):
    assert_rows_equal(
        test_line_dedup.outcome(jobs.line_dedup(spark, small_data)),
        test_line_dedup.brute_force(rows, 2, 24),
    )


def test_benchmark_decontamination(spark, small_data):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{small_data}/{table}.parquet'"
            )
        expected = connection.sql(sql_text("benchmark_decontamination"))
        actual = jobs.benchmark_decontamination(spark, small_data)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())


def test_minhash_near_duplicates(spark, small_data, rows):
    assert_rows_equal(
        jobs.minhash_near_duplicates(spark, small_data),
        test_minhash.brute_force(rows, jobs.NEAR_DUPLICATE_CONFIG),
    )


def test_repeated_passages(spark, small_data, rows):
    byte_lengths = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            byte_lengths[doc_id],
            byte_lengths[doc_id] - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, spans, deduped_bytes in test_substring_dedup.brute_force(rows, 50)
    ]
    assert_rows_equal(jobs.repeated_passages(spark, small_data), expected)


def test_embedding_near_duplicates(spark, small_data):
    components_df = jobs.embedding_near_duplicates(spark, small_data)
    assert components_df.dtypes == [
        ("vec_id", "bigint"),
        ("n_links", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    assert components_df.count() == read_table(spark, small_data, "embeddings").count()


def test_source_mix(spark, small_data, rows):
    mixed_rows = jobs.source_mix(spark, small_data).collect()
    assert {row.doc_id: row.size for row in mixed_rows} == {
        doc_id: len(text.encode().split()) for doc_id, text in rows
    }
    assert sum(
        {row.source: row.target for row in mixed_rows}.values()
    ) == pytest.approx(1.5 * sum(row.size for row in mixed_rows))
    assert all(row.taken in (0, row.size, 2 * row.size) for row in mixed_rows)
