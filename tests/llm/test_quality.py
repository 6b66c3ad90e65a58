"""Test the quality classifier against a reference k-NN implementation and on held-out labels."""

import random

import numpy as np
import pytest

from tests.llm.corpus import assert_preserves_extra_columns, documents, random_text
from trackmart.llm.inputs import read_table
from trackmart.llm.jobs import quality_scores
from trackmart.llm.quality import VOTE_POWER, _tf_idf, fit_quality_model, score_quality
from trackmart.llm.quality_terms import term_counts

LABEL_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(rng):
    """Generate synthetic low-quality text: noisy uppercase words or a single repeated word."""
    return rng.choice(
        [
            random_text(rng, 60).upper().replace(" ", "!! "),
            f"{random_text(rng, 1)} " * 60,
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, random_text(rng, 60) if doc_id % 3 else generate_corrupted_text(rng))
        for doc_id in range(150)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(200)] + [
        (None, 0),
        (1, None),
        (2, 1),
    ]
    docs_df = documents(spark, [*rows, rows[0], (None, "x"), (150, None)])
    return fit_quality_model(
        docs_df, documents(spark, labels, LABEL_SCHEMA), max_examples=120, neighbours=7
    )


def test_training_sample_is_capped_at_max_examples(model):
    assert model.examples.shape == (120, 48)


def test_votes_are_weighted_by_cosine_similarity(model):
    rng = random.Random(1)
    texts = [
        f"{random_text(rng, rng.randrange(5, 400))} {generate_corrupted_text(rng)[: rng.randrange(400)]}"
        for _ in range(300)
    ]
    expected = []
    for vector in (
        _tf_idf(term_counts(texts, model.classes), model.idf) @ model.projection
    ):
        similarities = model.examples @ vector / np.linalg.norm(vector)
        is_neighbour = similarities >= np.sort(similarities)[-7] - 1e-9
        expected.append(
            np.average(
                model.labels[is_neighbour],
                weights=similarities[is_neighbour] ** VOTE_POWER,
            )
        )
    assert any(0 < score < 1 for score in expected)
    assert model.scores(texts) == pytest.approx(expected)


def test_scores_edge_case_rows(spark, model):
    rng = random.Random(2)
    clean_text = random_text(rng, 60)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, generate_corrupted_text(rng)),
        (3, None),
        (4, ""),
        (5, f"{clean_text} {'w1 ' * 300_000}"),
        (6, " "),
    ]
    scored_rows = score_quality(documents(spark, rows), model).collect()
    assert_preserves_extra_columns(scored_rows)
    prior = model.labels.mean()
    assert [row.score for row in scored_rows[:-1]] == pytest.approx(
        [1, 1, 1, 0, prior, prior, 0]
    )
    assert 0 <= scored_rows[-1].score <= 1


def test_empty_tables(spark, model):
    docs_df = documents(spark, [(1, "a b")])
    assert (
        score_quality(
            docs_df, fit_quality_model(docs_df, spark.createDataFrame([], LABEL_SCHEMA))
        )
        .first()
        .score
        == 0.5
    )
    assert score_quality(documents(spark, []), model).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, medium_data, tmp_path):
    labels_df = read_table(spark, medium_data, "labels")
    rows = (
        quality_scores(spark, medium_data)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [row.predicted == quality for row in rows if row.quality == quality]
            )
            >= 0.9
        )

    (tmp_path / "documents.parquet").symlink_to(f"{medium_data}/documents.parquet")
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    rerun_scores = dict(
        quality_scores(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert all(rerun_scores[row.doc_id] == row.score for row in rows)
