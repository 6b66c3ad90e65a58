"""Test source mixing against hand-computed targets, a sort-based reference and expected inclusion probabilities."""

import math
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import expr, lit

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_preserves_extra_columns,
    documents,
    uses_python_udf,
    without_broadcasts,
)
from trackmart.llm.mixing import MixConfig, mix_sources, explode_copies

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    rows = [
        (1, "w " * 10, "B"),
        (2, "w " * 900, "a"),
        (3, "w " * 300, "é"),
        (4, "w\t\n" * 790, None),
        (None, None, None),
        (5, " \x0b", "a"),
    ]
    mixed_df = mix_sources(
        documents(spark, rows, SOURCE_DOCUMENT_SCHEMA).withColumn(
            "target", lit("replaced")
        )
    )
    assert not uses_python_udf(mixed_df)
    assert_preserves_extra_columns(mixed_df.collect())
    assert_rows_equal(
        mixed_df.select("doc_id", "size", "source_size", "target", "copies"),
        [
            (1, 10, 10, 20.0, 2),
            (2, 900, 900, 800.0, 1),
            (3, 300, 300, 600.0, 2),
            (4, 790, 790, 1580.0, 2),
            (None, 0, 790, 1580.0, 0),
            (5, 0, 900, 800.0, 0),
        ],
    )
    assert_rows_equal(
        explode_copies(mixed_df).filter("doc_id < 3").select("doc_id", "copy"),
        [(1, 1), (1, 2), (2, 1)],
    )


def test_sample_is_pareto_order_prefix_closest_to_target(spark):
    rng = random.Random(0)
    sources = ["hot"] * 5 + [f"s{i}" for i in range(9)]
    rows = [
        (i, "w " * int(rng.paretovariate(1) * 3), rng.choice(sources))
        for i in range(1500)
    ]
    docs = documents(
        spark, [*rows, (None, "w " * 20_000, "hot")], SOURCE_DOCUMENT_SCHEMA
    )
    with without_broadcasts(spark):
        mixed_df = mix_sources(docs, MixConfig(budget=0.8))
        actual = mixed_df.selectExpr(
            "*",
            "(pmod(xxhash64(0, doc_id, text), 4503599627370496) + 0.5D) / 4503599627370496 AS u",
        )
        actual = actual.orderBy("source").collect()
    for _, group in groupby(actual, lambda row: row.source):
        source_rows = list(group)
        full_copies, remainder = divmod(
            source_rows[0].target, source_rows[0].source_size
        )
        scale = remainder / sum(math.ceil(row.size**1.5) for row in source_rows)
        inclusion_probs = [min(scale * row.size**0.5, 1) for row in source_rows]
        odds_ratios = [
            row.u / (1 - row.u) * (1 - prob) / prob if remainder else 0
            for row, prob in zip(source_rows, inclusion_probs)
        ]
        cumulative_size = 0
        for _, row in sorted(zip(odds_ratios, source_rows), key=lambda pair: pair[0]):
            assert (
                row.copies
                == full_copies + (cumulative_size + row.size / 2 <= remainder)
                <= 2
            )
            cumulative_size += row.size
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            )
            <= max(row.size for row in source_rows) / 2
        )
    repartitioned_mix_df = mix_sources(docs.repartition(5), MixConfig(budget=0.8))
    assert_rows_equal(
        repartitioned_mix_df.select("doc_id", "copies"),
        [(row.doc_id, row.copies) for row in actual],
    )


def test_inclusion_probabilities_follow_size_and_explicit_weights(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id",
        "repeat('w ', IF(id % 2 = 0, 1, 9)) AS text",
        "string(id % 3) AS source",
    )
    weights_df = spark.createDataFrame(
        [("0", 1), ("1", 1)], "source string, weight int"
    )
    mixed_df = mix_sources(docs, MixConfig(budget=0.28 * 2 / 3), weights_df)
    inclusion_rates = {
        (row[0], row[1]): row[2]
        for row in mixed_df.groupBy(expr("source = '2'"), "size")
        .avg("copies")
        .collect()
    }
    assert inclusion_rates == pytest.approx(
        {(False, 1): 0.1, (False, 9): 0.3, (True, 1): 0, (True, 9): 0}, abs=0.02
    )


def test_duplicate_rows_get_same_copy_count(spark):
    rows = [(i // 2, "w w", "only") for i in range(40)]
    copies_df = (
        mix_sources(documents(spark, rows, SOURCE_DOCUMENT_SCHEMA))
        .select("doc_id", "copies")
        .distinct()
    )
    assert_rows_equal(copies_df.groupBy("copies").count(), [(1, 10), (2, 10)])


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_corpus_without_words_yields_no_copies(spark, rows):
    assert_rows_equal(
        mix_sources(documents(spark, rows, SOURCE_DOCUMENT_SCHEMA)).select(
            "target", "copies"
        ),
        [(0.0, 0)] * len(rows),
    )
