"""Tests for language identification: held-out accuracy, sparsity, calibration and edge cases."""

import random
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpus import assert_preserves_extra_columns, documents
from trackmart.llm import language
from trackmart.llm.inputs import read_table
from trackmart.llm.jobs import language_identification
from trackmart.llm.language import (
    FtrlConfig,
    fit_language_model,
    identify_languages,
    ngram_counts,
)

LABELLED_SCHEMA = "text string, lang string"
# Synthetic languages; the first two share most of their syllables.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu "],
    "bb": ["ka", "lo", "mi", "re "],
    "cc": ["жи", "ра", "фо "],
}


def generate_sentences(seed, num_per_language, num_syllables):
    rng = random.Random(seed)
    return [
        ("".join(rng.choices(syllables, k=num_syllables)), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(num_per_language)
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    return documents(
        spark,
        [*generate_sentences(0, 400, 5), (None, "dd"), ("123", "ee"), ("kalo", None)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_edge_cases(spark, model):
    rows = [
        (1, "ЖИРА"),
        (1, "ЖИРА"),
        (None, "katu tu"),
        (2, None),
        (3, ""),
        (4, "12 ½ 😀"),
        (5, "tu " * 9 + "жира фо " * 200_000),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert_preserves_extra_columns(predictions)
    assert model.languages == ("aa", "bb", "cc")
    assert [row.lang_pred for row in predictions] == [
        "cc",
        "cc",
        "aa",
        "und",
        "und",
        "und",
        "cc",
    ]
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and 0 <= row.score <= 1
        for row in predictions
    )


def test_temperature_scaling_calibrates_scores(model):
    def compute_calibration_error(candidate_model):
        predictions = [
            (*candidate_model.predict(text), lang)
            for text, lang in generate_sentences(1, 500, 5)
        ]
        return abs(
            np.mean(
                [score - (predicted == lang) for predicted, score, lang in predictions]
            )
        )

    assert compute_calibration_error(model) < 0.03
    assert compute_calibration_error(model) < min(
        compute_calibration_error(
            replace(model, temperature=model.temperature * factor)
        )
        for factor in (0.2, 5)
    )


def test_l1_regularization_produces_sparse_weights(labelled, model):
    sparse_model = fit_language_model(labelled, ftrl=FtrlConfig(l1=3))
    assert len(sparse_model.weights) < len(model.weights) / 2
    assert sparse_model.predict("жира")[0] == "cc"


def test_learns_rare_language_within_max_examples(spark):
    rows = [*generate_sentences(2, 300, 12)[:300], ("жирафо жи", "cc")]
    assert (
        fit_language_model(
            spark.createDataFrame(rows, LABELLED_SCHEMA), max_examples=10
        ).predict("фо жира")[0]
        == "cc"
    )


def test_chunking_preserves_ngram_counts(monkeypatch):
    text = generate_sentences(3, 1, 500)[0][0]
    unchunked_counts = ngram_counts(text)
    monkeypatch.setattr(language, "_CHUNK_CHARACTERS", 37)
    assert np.array_equal(ngram_counts(text), unchunked_counts)
    assert unchunked_counts[1].sum() == 3 * (len(text) + 2) - 3


def test_empty_tables(spark, model):
    assert fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA)).predict(
        "kalo"
    ) == ("und", 0)
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_held_out_accuracy(spark, medium_data):
    predictions_df = language_identification(spark, medium_data).join(
        read_table(spark, medium_data, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        >= 0.97
    )
