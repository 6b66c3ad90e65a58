"""End-to-end pipeline tests on a synthetic corpus seeded with a test case for each stage."""

import random

import pytest

import corpus_pipeline
from tests.compare import assert_rows_equal
from tests.llm.corpus import assert_preserves_extra_columns, documents, random_text
from trackmart.sources.scratch import materialize

SCHEMA = "doc_id long, text string, source string, n_chars long, score string, spans string, n_near string"
JUNK, EXACT_COPY, SHARED_LINE, NEAR_COPY, QUOTES_ITEM, IS_ITEM, NO_TEXT = range(
    100, 107
)


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    rows = [
        (doc_id, text, f"s{len(text or '') % 3}", len(text or ""), "own", "own", "own")
        for doc_id, text in rows
    ]
    documents(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng = random.Random(0)
    benchmark_text = random_text(rng, 20)
    texts = {doc_id: random_text(rng, 120) for doc_id in range(40)} | {
        doc_id: f"{random_text(rng, 1)}!! " * 80 for doc_id in range(40, 70)
    }
    texts |= {
        JUNK: "w7!! " * 90,
        EXACT_COPY: texts[0],
        SHARED_LINE: f"{random_text(rng, 100)}\n{texts[1]}s",
        NEAR_COPY: f"{texts[2]} w1 w2",
        QUOTES_ITEM: f"{random_text(rng, 50)} {benchmark_text} {random_text(rng, 50)}",
        IS_ITEM: benchmark_text,
        NO_TEXT: None,
        None: random_text(rng, 100),
    }
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(70)]
    data_dir = write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*texts.items(), (3, texts[3])],
        labels,
        [(1, benchmark_text)],
    )
    return data_dir, texts, benchmark_text


def test_each_stage_changes_only_targeted_documents(spark, planted):
    data_dir, texts, benchmark_text = planted
    expected_changes = [
        ({JUNK, *range(40, 70)}, {}),
        ({EXACT_COPY}, {SHARED_LINE: texts[SHARED_LINE].split("\n")[0]}),
        ({NEAR_COPY}, {}),
        ({IS_ITEM}, {QUOTES_ITEM: texts[QUOTES_ITEM].replace(benchmark_text, "\n")}),
    ]
    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for stage_index, ((_, stage), (dropped_ids, edited_texts)) in enumerate(
        zip(corpus_pipeline.STAGES, expected_changes)
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        } | edited_texts
        assert docs_df.dtypes == source_df.dtypes
        assert_rows_equal(
            docs_df.select("doc_id", "text"),
            [*texts.items(), *[(3, texts[3])] * (stage_index < 2)],
        )

    mixture_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert_preserves_extra_columns(mixture_rows)
    assert all(row.n_chars == len(row.text) for row in mixture_rows)
    assert {(row.score, row.spans, row.n_near) for row in mixture_rows} == {
        ("own", "own", "own")
    }
    word_count = sum(len((text or "").split()) for text in texts.values())
    assert sum(row.size for row in mixture_rows) == pytest.approx(
        1.5 * word_count, abs=3 * 60
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
