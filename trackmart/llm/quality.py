"""Document quality scoring with weighted k-nearest neighbours (k-NN) in a latent semantic analysis (LSA) space.

The space comes from a truncated SVD of the labelled documents' TF-IDF matrix. The labelled vectors are
broadcast, and every document is compared with all of them in an exact, batched search.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, xxhash64

from trackmart.llm.batches import iter_text_chunks, use_small_batches
from trackmart.llm.frames import share
from trackmart.llm.quality_terms import (
    FAMILY_SIZES,
    FAMILY_OFFSETS,
    NUM_TERMS,
    character_classes,
    term_counts,
)

# Minimum score for a document to be accepted.
MIN_QUALITY = 0.3
# Maximum number of training examples. Bounds both memory use during fitting and the broadcast size.
MAX_EXAMPLES = 6000
# Votes are weighted by cosine similarity to this power, so many distant examples cannot outweigh a few close ones.
VOTE_POWER = 8
_BLOCK_ROWS = 128
# Similarities within this tolerance count as ties, so rounding errors do not affect neighbour selection.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model of labelled unit vectors, with the IDF weights and projection used to embed term counts."""

    classes: np.ndarray
    idf: np.ndarray
    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Return the similarity-weighted mean label of each text's nearest neighbours, including ties."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        scores = np.full(len(texts), self.labels.mean())
        kth = max(len(self.labels) - self.neighbours, 0)
        for start in range(0, len(texts), _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            vectors = _normalize_rows(
                _tf_idf(term_counts(texts[block], self.classes), self.idf)
                @ self.projection
            )
            cosines = vectors @ self.examples.T
            cutoff = np.maximum(
                np.partition(cosines, kth, axis=1)[:, kth, None] - _TIE_TOLERANCE,
                _TIE_TOLERANCE,
            )
            rows, neighbour_idx = np.divmod(
                np.flatnonzero(cosines >= cutoff), len(self.labels)
            )
            weights = cosines[rows, neighbour_idx] ** VOTE_POWER
            weighted_sum, total_weight = (
                np.bincount(rows, votes, len(vectors))
                for votes in (weights * self.labels[neighbour_idx], weights)
            )
            np.divide(
                weighted_sum, total_weight, out=scores[block], where=total_weight > 0
            )
        return scores.clip(0, 1).round(12)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = 48,
    neighbours: int = 25,
) -> QualityModel:
    """Fit a model on up to `max_examples` of the documents in `labels` (`doc_id`, `quality` 0 or 1).

    Examples are sampled by a hash of their id. Labels with a null id or quality are ignored, and multiple
    labels for the same id are averaged.
    """
    char_classes = character_classes()

    @arrow_udf("binary")
    def count_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield pa.array(
                [row.tobytes() for row in term_counts(texts, char_classes)], pa.binary()
            )

    sampled_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", count_terms("text").alias("counts"))
        .groupBy("doc_id", "label")
        .agg(F.max("counts").alias("counts"))
        .collect()
    )
    rows.sort()
    counts = np.frombuffer(b"".join(row.counts for row in rows), np.float32).reshape(
        -1, NUM_TERMS
    )
    idf = 1 + np.log((1 + len(rows)) / (1 + np.count_nonzero(counts, axis=0)))
    tfidf = _tf_idf(counts, idf)
    projection = np.linalg.eigh(tfidf.T @ tfidf).eigenvectors[:, -dimensions:].copy()
    examples = _normalize_rows(tfidf @ projection)
    return QualityModel(
        char_classes,
        idf,
        projection,
        examples,
        np.array([row.label for row in rows]),
        neighbours,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality `score` from 0 to 1 that depends only on the document's text; higher is better.

    Null or empty text has no neighbours and gets the mean training label. If the model has no examples,
    every score is 0.5.
    """
    use_small_batches(docs.sparkSession)
    load_model = share(docs.sparkSession, model)

    @arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = load_model()
        for texts in iter_text_chunks(batches):
            yield pa.array(scorer.scores(texts))

    # Mark the UDF nondeterministic so that filtering on the score does not make Spark evaluate it twice.
    return docs.withColumn("score", score_texts.asNondeterministic()("text"))


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with square-root term frequencies, L2-normalizing each term family separately."""
    tfidf = np.sqrt(counts) * idf
    for start, size in zip(FAMILY_OFFSETS, FAMILY_SIZES):
        _normalize_rows(tfidf[:, start : start + size])
    return tfidf


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize rows in place, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, norms, out=matrix, where=norms > 0)
