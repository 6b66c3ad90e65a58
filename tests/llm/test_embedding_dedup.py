"""Test embedding deduplication against the full cosine similarity matrix."""

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, find_component_ids
from trackmart.llm.cosine_tiles import find_similar_pairs, normalize_rows
from trackmart.llm.embedding_dedup import find_embedding_components

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors(seed, num_vectors, dim):
    """Generate vectors around a few centroids, with many pairs at a cosine similarity near 0.98."""
    rng = np.random.default_rng(seed)
    centroids = normalize_rows(
        rng.normal(size=(num_vectors // 12, dim)) * np.linspace(3, 0.5, dim)
    )
    noisy_vectors = (
        centroids[rng.integers(len(centroids), size=num_vectors)]
        + rng.normal(size=(num_vectors, dim)) * 0.17 / dim**0.5
    )
    return noisy_vectors * rng.uniform(0.1, 10, (num_vectors, 1))


@pytest.mark.parametrize("length", [3, 40])
def test_tiled_search_matches_full_similarity_matrix(length):
    vectors = generate_clustered_vectors(0, 1300, length)
    axes = np.linalg.qr(np.random.default_rng(1).normal(size=(length, length))).Q
    is_similar = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98

    def collect_pairs(left, right):
        return sorted(
            pair
            for batch in find_similar_pairs(left, right, axes, 0.98)
            for pair in zip(*batch)
        )

    assert collect_pairs(vectors, None) == sorted(
        zip(*np.triu(is_similar, 1).nonzero())
    )
    assert collect_pairs(vectors[:700], vectors[700:]) == sorted(
        zip(*is_similar[:700, 700:].nonzero())
    )


@pytest.mark.parametrize("tile_numbers", [2**19, 200])
def test_matches_brute_force(spark, tile_numbers):
    vectors = generate_clustered_vectors(2, 600, 16)
    vectors[400:] = vectors[7]
    labels = np.arange(600) % 7 // 5
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98) & (
        labels == labels[:, None]
    )
    component_ids = find_component_ids(range(600), np.argwhere(adjacency).tolist())
    rows = list(zip(range(600), vectors.tolist(), labels.tolist()))
    assert_rows_equal(
        find_embedding_components(
            documents(spark, rows, VECTOR_SCHEMA), tile_numbers=tile_numbers
        ),
        [
            (
                vec_id,
                int(adjacency[vec_id].sum()) - 1,
                component_ids[vec_id],
                component_ids[vec_id] == vec_id,
            )
            for vec_id in range(600)
        ],
    )


def test_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (1, [3.0, 4.0], 1),
        (1, [3.0, 4.0], 1),
        (2, [0.0, 2.0**1000], 1),
        (3, [3.0, 4.0], None),
        (4, [3.0, 4.0], None),
        (5, [3.0, 4.0, 0.0], 1),
        (6, [3e-300, 4e-300, 0.0], 1),
        (None, [3.0, 4.0], 1),
    ]
    expected_clustered = [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (5, 1, 5, True),
        (6, 1, 5, False),
    ]
    assert_rows_equal(
        find_embedding_components(documents(spark, rows, VECTOR_SCHEMA), threshold=0.8),
        [
            *expected_singletons,
            *expected_clustered,
            (3, 0, 3, True),
            (4, 0, 4, True),
            (None, 0, None, True),
        ],
    )


def test_empty_table(spark):
    assert find_embedding_components(documents(spark, [], VECTOR_SCHEMA)).isEmpty()
