"""Test benchmark decontamination against brute-force n-gram matching."""

import math
import random
import re

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import assert_preserves_extra_columns, documents, random_text
from trackmart.llm.decontamination import find_contamination, remove_contamination

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force(rows, items, window, coverage):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        ngram_size = min(window, math.ceil(coverage * len(words)))
        for start in range(len(words) - ngram_size + 1 if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), set()
            ).add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + window, len(words)) + 1):
                if item_ids := item_ids_by_ngram.get(tuple(words[start:end])):
                    matched_positions.update(range(start, end))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


@pytest.mark.parametrize(
    ("window", "coverage", "shard_bytes"), [(10, 1.0, 2**20), (7, 0.6, 600)]
)
def test_matches_brute_force(spark, window, coverage, shard_bytes):
    rng = random.Random(window)
    items = [
        (item_id, random_text(rng, rng.choice([6, 9, 10, 11, 30]), 3))
        for item_id in range(30)
    ]
    items += [
        (100, "Élan_VITAL!"),
        (101, "?!"),
        (102, None),
        (None, "only this"),
        (3, "lone"),
        items[5],
    ]
    rows = [(doc_id, random_text(rng, rng.randrange(300), 4)) for doc_id in range(60)]
    rows += [
        (70, "an Élan, vital; élan vital"),
        (71, None),
        (72, ""),
        (None, "ONLY\x00this lone"),
        rows[1],
    ]
    rows.append((73, f"{random_text(rng, 30_000, 9)} {items[0][1]}"))
    matches_df = find_contamination(
        documents(spark, rows),
        documents(spark, items, ITEM_SCHEMA),
        window,
        coverage,
        shard_bytes,
    )
    assert_rows_equal(
        matches_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        list(brute_force(rows, items, window, coverage)),
    )


def test_removes_matched_spans_and_drops_mostly_contaminated_documents(spark):
    benchmark_df = spark.createDataFrame(
        [(9, "red green blue"), (10, "green blue café")], ITEM_SCHEMA
    )
    rows = [
        (1, "😀 one two: RED, green blue café! three four"),
        (2, "red green blue, he said"),
        (3, "red blue"),
        (4, None),
    ]
    cleaned_df = remove_contamination(
        find_contamination(documents(spark, rows), benchmark_df)
    )
    assert_preserves_extra_columns(cleaned_df.collect())
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "item_ids", "spans"),
        [
            (1, "😀 one two: \n! three four", ["10", "9"], [(3, 7, 11, 31)]),
            (3, "red blue", [], []),
            (4, None, [], []),
        ],
    )


def test_span_removal_creates_no_new_matches(spark):
    rng = random.Random(2)
    items = [
        (1, "red green blue"),
        (2, "one two"),
        *((item_id, random_text(rng, 3, 5)) for item_id in range(3, 20)),
    ]
    rows = [(doc_id, random_text(rng, 200, 5)) for doc_id in range(30)]
    rows += [
        (30, "so red red one two green blue green blue é"),
        (31, "one two"),
        (32, None),
    ]
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)

    def decontaminate(across_cuts):
        matches_df = find_contamination(
            documents(spark, rows), benchmark_df, across_cuts=across_cuts
        )
        return (
            remove_contamination(matches_df, max_hit_share=1)
            .select("doc_id", "text")
            .collect()
        )

    def count_matched_words(doc_rows):
        return sum(n_hit for _, _, n_hit, _ in brute_force(doc_rows, items, 10, 1.0))

    assert count_matched_words(decontaminate(False)) > 0
    cleaned_rows = decontaminate(True)
    assert count_matched_words(cleaned_rows) == 0
    assert cleaned_rows[30:] == [(30, "so \n é"), (31, "\n"), (32, None)]


def test_empty_tables(spark):
    empty_benchmark_df = spark.createDataFrame([], ITEM_SCHEMA)
    benchmark_df = spark.createDataFrame([(1, "a")], ITEM_SCHEMA)
    assert_rows_equal(
        find_contamination(documents(spark, [(1, "a b")]), empty_benchmark_df).select(
            "n_words", "n_hit"
        ),
        [(2, 0)],
    )
    assert find_contamination(documents(spark, []), benchmark_df).isEmpty()
