"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest
from pyspark.sql.functions import col, least, levenshtein, lit, when

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_preserves_extra_columns,
    documents,
    apply_random_edits,
    random_text,
    uses_python_udf,
    without_broadcasts,
)
from trackmart.llm.edit_distance import edit_distance
from trackmart.llm.line_dedup import dedup_lines


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if abs(len(left) - len(right)) > max_edits:
        return False
    mismatch_pos = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    edit_offsets = ((0, 1), (1, 0), (1, 1))
    return mismatch_pos is None or any(
        is_within_edit_distance(
            left[mismatch_pos + a :], right[mismatch_pos + b :], max_edits - 1
        )
        for a, b in edit_offsets
    )


def brute_force(rows, max_edits, min_length):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        retained_lines, n_exact, n_near = [], 0, 0
        for raw_line in text.split("\n"):
            line = raw_line.strip(" \t\r")
            if line and line in seen:
                n_exact += 1
            elif any(
                min(len(line), len(other)) >= min_length
                and is_within_edit_distance(line, other, max_edits)
                for other in seen
            ):
                n_near += 1
            else:
                retained_lines.append(raw_line)
            seen.add(line)
        result.append(
            (doc_id, "\n".join(retained_lines), text.count("\n") + 1, n_exact, n_near)
        )
    return result


def outcome(df):
    return df.select("doc_id", "text", "n_lines", "n_exact", "n_near")


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5, 30])
def test_edit_distance_matches_builtin_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    texts = [
        "".join(rng.choices("abé😀", k=rng.choice([0, 1, 3, 9, 70, 150])))
        for _ in range(400)
    ]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randrange(2 * max_edits + 3)))
        for text in texts
    ] + [(None, "a")]
    df = spark.createDataFrame(pairs, "a string, b string")
    expected = when(
        col("a").isNotNull(), least(levenshtein("a", "b"), lit(max_edits + 1))
    )
    assert (
        df.filter(
            ~edit_distance(col("a"), col("b"), max_edits).eqNullSafe(expected)
        ).collect()
        == []
    )


@pytest.mark.parametrize(("max_edits", "min_length"), [(2, 24), (3, 8)])
def test_matches_brute_force(spark, max_edits, min_length):
    rng = random.Random(max_edits)
    lengths = [min_length + offset for offset in (-2, 0, 1, 15, 16, 17, 32, 80)] * 6
    base_lines = ["".join(rng.choices("abcd é", k=length)) for length in lengths]
    template = "Copyright {} by the authors of this made-up page. All rights reserved."

    def generate_line():
        if rng.random() < 0.3:
            return template.format(rng.randrange(10**5))
        return apply_random_edits(
            rng, rng.choice(base_lines), rng.randrange(max_edits + 2)
        ) + rng.choice(["", "", " ", "\r"])

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randrange(1, 9))))
        for doc_id in range(150)
    ]
    with without_broadcasts(spark):
        deduped_df = dedup_lines(documents(spark, rows), max_edits, min_length)
        assert_rows_equal(outcome(deduped_df), brute_force(rows, max_edits, min_length))


def test_edge_cases(spark):
    long_line = random_text(random.Random(0), 40_000)
    rows = [
        (1, "a\n\n \nb\na\n"),
        (1, "a\n\n \nb\na\n"),
        (2, None),
        (3, ""),
        (None, "a\na"),
        (4, "b\nc"),
        (4, "d\n\tb\r"),
        (5, long_line),
        (6, f"x{long_line}y"),
    ]
    deduped_df = dedup_lines(
        documents(spark, rows).withColumn("n_lines", lit("replaced"))
    )
    assert not uses_python_udf(deduped_df)
    assert_preserves_extra_columns(deduped_df.collect())
    assert_rows_equal(
        outcome(deduped_df),
        [
            (1, "a\n\n \nb\n", 6, 1, 0),
            (1, "a\n\n \nb\n", 6, 1, 0),
            (2, None, 0, 0, 0),
            (3, "", 1, 0, 0),
            (None, "a\na", 2, 0, 0),
            (4, "c", 2, 1, 0),
            (4, "d", 2, 1, 0),
            (5, long_line, 1, 0, 0),
            (6, "", 1, 0, 1),
        ],
    )


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
