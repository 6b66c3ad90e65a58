"""Test MinHash near-duplicate clustering against all-pairs Jaccard similarity of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_preserves_extra_columns,
    documents,
    random_text,
    find_component_ids,
    without_broadcasts,
)
from trackmart.llm import minhash
from trackmart.llm.classes import deduplicate_by_component
from trackmart.llm.jobs import NEAR_DUPLICATE_CONFIG
from trackmart.llm.minhash import cluster_near_duplicates
from trackmart.llm.shingles import MinHashConfig, MinHashSketcher


def brute_force(rows, config):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - config.shingle_words + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + config.shingle_words]) for start in starts
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= config.percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    component_ids = find_component_ids(shingles, edges)
    return [
        (key, len(shingles[key]), component_ids[key], component_ids[key] == key)
        for key in shingles
    ]


def replace_random_words(rng, text, num_replacements):
    words = text.split()
    for _ in range(num_replacements):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize(
    ("rule", "tile_texts"), [(MinHashConfig(), 256), (NEAR_DUPLICATE_CONFIG, 8)]
)
def test_matches_brute_force(spark, rule, tile_texts):
    rng = random.Random(tile_texts)
    texts = [random_text(rng, 100) for _ in range(12)]
    texts += [replace_random_words(rng, texts[0], rng.randrange(7)) for _ in range(130)]
    for _ in range(250):
        texts.append(replace_random_words(rng, rng.choice(texts), rng.randrange(5)))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    with without_broadcasts(spark):
        assert_rows_equal(
            cluster_near_duplicates(documents(spark, rows), rule, tile_texts),
            brute_force(rows, rule),
        )


def test_candidate_rows_scale_linearly_for_skewed_buckets(spark, monkeypatch):
    rng = random.Random(0)
    candidate_counts = []
    original_linked = minhash._linked
    base_text = random_text(rng, 150)
    template = random_text(rng, 80)
    texts = [replace_random_words(rng, base_text, 1) for _ in range(600)] + [
        f"{template} {random_text(rng, 12)}" for _ in range(600)
    ]

    def linked_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_linked(candidates_df, *args)

    monkeypatch.setattr(minhash, "_linked", linked_spy)
    components_df = cluster_near_duplicates(
        documents(spark, list(enumerate(texts))), NEAR_DUPLICATE_CONFIG, tile_texts=16
    )
    assert_rows_equal(
        components_df.filter("kept").select("doc_id"),
        [(doc_id,) for doc_id in (0, *range(600, 1200))],
    )
    assert len(candidate_counts) == 1 and candidate_counts[0] < 10 * len(texts)


def test_edge_cases_and_similarity_threshold(spark):
    words = [f"w{i}" for i in range(22)]
    long_text = random_text(random.Random(0), 100_000, 10**9)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:19]).upper()),
        (3, " ".join(words[4:])),
        (4, "a\tb"),
        (4, "a\tb"),
        (5, " A\x0b\nB "),
        (6, "a b"),
        (None, "a b"),
        (7, None),
        (8, " "),
        (9, " "),
        (10, long_text),
        (11, f"{long_text} more"),
        (12, "É"),
        (13, "é"),
        (14, "É"),
        (14, "é"),
    ]
    docs = documents(spark, rows)
    components_df = cluster_near_duplicates(docs, NEAR_DUPLICATE_CONFIG)
    shingle_counts = [20, 17, 16, 1, 1, 1, 1, 1, 0, 0, 0, 99_998, 99_999, 1, 1, 1, 1]
    component_ids = [1, 1, 3, 4, 4, 4, 6, None, 7, 8, 9, 10, 10, 12, 12, 12, 12]
    assert_rows_equal(
        components_df,
        [
            (doc_id, count, component_id, doc_id == component_id)
            for (doc_id, _), count, component_id in zip(
                rows, shingle_counts, component_ids
            )
        ],
    )
    deduped_df = deduplicate_by_component(docs, components_df)
    assert deduped_df.columns == docs.columns
    assert_preserves_extra_columns(deduped_df.collect())
    assert_rows_equal(
        deduped_df.select("doc_id"), [(doc_id,) for doc_id in set(component_ids)]
    )


def test_half_key_collision_rate_matches_expected_probability():
    rng = random.Random(0)
    sketcher = MinHashSketcher(NEAR_DUPLICATE_CONFIG)
    pairs = [
        (text, " ".join(text.split()[:87]))
        for text in (random_text(rng, 102, 10**9) for _ in range(500))
    ]
    collision_counts = [
        (sketcher(a.encode())[2] == sketcher(b.encode())[2]).sum() for a, b in pairs
    ]
    collision_prob = 0.85**NEAR_DUPLICATE_CONFIG.half_hashes
    assert np.mean(collision_counts) == pytest.approx(
        NEAR_DUPLICATE_CONFIG.halves * collision_prob, rel=0.03
    )
    assert np.var(collision_counts) == pytest.approx(
        NEAR_DUPLICATE_CONFIG.halves * collision_prob * (1 - collision_prob), rel=0.2
    )
    assert (
        NEAR_DUPLICATE_CONFIG.miss_chance(0.85) < 1e-5
        and MinHashConfig().miss_chance(0.8) < 1e-4
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
