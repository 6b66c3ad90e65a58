"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Weights are trained with follow-the-regularised-leader (FTRL) and an elastic net penalty (McMahan et al., 2013).
Probabilities are then calibrated by temperature scaling on a held-out set (Guo et al., 2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from trackmart.llm.batches import iter_text_chunks, use_small_batches
from trackmart.llm.frames import share, with_struct_fields
from trackmart.operators.joins import skew_join
from trackmart.operators.ranking import top_per_group
from trackmart.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
# Maximum number of training documents, overall and per language. These limit memory use during fitting.
MAX_EXAMPLES = 8000
MAX_PER_LANGUAGE = 1000
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 17

_CHUNK_CHARACTERS = 2**20
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.05, 20, 241)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL settings: per-weight learning rate `alpha` / (`beta` + sqrt(sum(g^2))), L1/L2 penalties and epoch count."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.005
    l2: float = 0.01
    epochs: int = 3


@dataclass(frozen=True)
class LanguageModel:
    """Sparse classifier with one `weights` column per language. Features with all-zero weights share row 0."""

    languages: tuple[str, ...]
    idf: np.ndarray
    row_of: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, ngrams: np.ndarray) -> np.ndarray:
        return _tf_idf(ngrams, self.idf) @ self.weights.take(
            self.row_of.take(ngrams[0]), axis=0
        )

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        probabilities = _softmax(self.logits(ngram_counts(text)) / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())


def fit_language_model(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_per_language: int = MAX_PER_LANGUAGE,
    ftrl: FtrlConfig = FtrlConfig(),
) -> LanguageModel:
    """Fit a classifier on `text` and `lang`, skipping rows with a null language or no letters.

    Distinct texts are sampled by hash, round-robin across languages up to the limits, so common languages cannot
    crowd out rare ones. N-grams are counted on the executors, and only the counts are collected to the driver.
    """

    @arrow_udf("binary")
    def count_ngrams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield pa.array(
                [ngram_counts(text).tobytes() for text in texts], pa.binary()
            )

    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    valid_df = valid_df.select("lang", "text", xxhash64("text").alias("draw"))
    with scratch_scope():
        sample_df = broadcast(
            _sample_per_language(valid_df, max_per_language)
            .orderBy("turn", "draw", "lang")
            .limit(max_examples)
        )
        examples_df = valid_df.join(sample_df, ["lang", "draw"]).select(
            "turn", "lang", count_ngrams("text")
        )
        rows = sorted(examples_df.distinct().collect())

    languages = tuple(sorted({lang for _, lang, _ in rows}))
    training, calibration = [], []
    for rank, lang, ngram_bytes in rows:
        example = np.frombuffer(ngram_bytes, np.int32).reshape(2, -1), languages.index(
            lang
        )
        (training if rank % _CALIBRATION_STRIDE else calibration).append(example)
    model = _train(training, languages, ftrl)
    return replace(model, temperature=_fit_temperature(model, calibration))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its calibrated probability `score` to each document.

    Predictions use only `text`. The result is `und` with score 0 if the text is null or has no letters, or if
    the model has no languages. Ties are broken by language sort order.
    """
    use_small_batches(docs.sparkSession)
    load_model = share(docs.sparkSession, model)

    @arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = load_model()
        for texts in iter_text_chunks(batches):
            yield pa.array(
                map(classifier.predict, texts), _PREDICTION_TYPE, size=len(texts)
            )

    # Mark the UDF nondeterministic so that filtering on the language does not make Spark evaluate it twice.
    return with_struct_fields(docs, predict_language.asNondeterministic()("text"))


def ngram_counts(text: str) -> np.ndarray:
    """Return a two-row array of the lowercased text's distinct n-gram hashes and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    if len(code_points) <= _CHUNK_CHARACTERS:
        return np.array(
            np.unique(_hash_ngrams(code_points, 0), return_counts=True), np.int32
        )
    starts = range(0, len(code_points), _CHUNK_CHARACTERS)
    counts = sum(
        np.bincount(_hash_ngrams(code_points, start), minlength=2**FEATURE_BITS)
        for start in starts
    )
    return np.array([counts.nonzero()[0], counts[counts > 0]], np.int32)


def _sample_per_language(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Return the `sample_size` smallest distinct hashes (`draw`) per language, with their rank in `turn`.

    Hashes are uniformly distributed, so a cutoff can be estimated from each language's count. Only about twice
    the sample size is then sorted, regardless of how many documents the language has.
    """
    hashes_df = materialize(labelled_df.select("lang", "draw").distinct())
    with_counts_df = skew_join(hashes_df, hashes_df.groupBy("lang").count(), ["lang"])
    candidates_df = with_counts_df.filter(
        (col("draw") / 2.0**64 + 0.5) * col("count") <= 2 * sample_size + 30
    )
    return top_per_group(candidates_df, ["lang"], ["draw"], sample_size, "turn")


def _hash_ngrams(code_points: np.ndarray, start: int) -> np.ndarray:
    """Return the hashed feature indices of the n-grams that begin in the chunk at `start`."""
    hashes = np.ones(
        _CHUNK_CHARACTERS if len(code_points) > _CHUNK_CHARACTERS else len(code_points),
        np.uint32,
    )
    features = []
    for offset in range(start, start + MAX_NGRAM_LENGTH):
        last_characters = code_points[offset : offset + _CHUNK_CHARACTERS]
        hashes = (hashes[: len(last_characters)] + last_characters) * _HASH_MULTIPLIER
        features.append(hashes >> np.uint32(32 - FEATURE_BITS))
        hashes ^= hashes >> np.uint32(15)
    return np.concatenate(features)


def _tf_idf(ngrams: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(ngrams[1])) * idf.take(ngrams[0])
    return values / np.sqrt(values @ values)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _train(
    examples: Sequence[tuple[np.ndarray, int]],
    languages: tuple[str, ...],
    ftrl: FtrlConfig,
) -> LanguageModel:
    doc_frequency = np.zeros(2**FEATURE_BITS)
    for ngrams, _ in examples:
        doc_frequency[ngrams[0]] += 1
    idf = (1 + np.log((1 + len(examples)) / (1 + doc_frequency))).astype(np.float32)
    linear_accum, squared_accum = np.zeros(
        (2, 2**FEATURE_BITS, len(languages)), np.float32
    )

    def compute_weights(linear: np.ndarray, squared: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the regularised cumulative loss; zero where abs(`linear`) <= `l1`."""
        soft_thresholded = linear - linear.clip(-ftrl.l1, ftrl.l1)
        return -soft_thresholded / (
            (ftrl.beta + np.sqrt(squared)) / ftrl.alpha + ftrl.l2
        )

    for ngrams, label in list(examples) * ftrl.epochs:
        features = ngrams[0]
        values = _tf_idf(ngrams, idf).astype(np.float32)
        linear, old_squared = linear_accum.take(features, axis=0), squared_accum.take(
            features, axis=0
        )
        weights = compute_weights(linear, old_squared)
        error = _softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        squared_accum[features] = new_squared = old_squared + gradient**2
        linear_accum[features] = (
            linear
            + gradient
            - (np.sqrt(new_squared) - np.sqrt(old_squared)) / ftrl.alpha * weights
        )

    active_features = np.flatnonzero((np.abs(linear_accum) > ftrl.l1).any(axis=1))
    feature_to_row = np.zeros(2**FEATURE_BITS, np.int32)
    feature_to_row[active_features] = np.arange(1, len(active_features) + 1)
    return LanguageModel(
        languages,
        idf,
        feature_to_row,
        np.pad(
            compute_weights(
                linear_accum[active_features], squared_accum[active_features]
            ),
            ((1, 0), (0, 0)),
        ),
    )


def _fit_temperature(
    model: LanguageModel, examples: Sequence[tuple[np.ndarray, int]]
) -> float:
    """Return the temperature minimizing cross-entropy. Label smoothing stops perfect accuracy driving it to zero."""
    if not examples:
        return 1.0
    logits = np.array([model.logits(ngrams) for ngrams, _ in examples])
    smoothing = 1 / (len(examples) + 2)
    targets = np.eye(len(model.languages))[[label for _, label in examples]]
    targets = targets * (1 - smoothing) + smoothing / len(model.languages)
    losses = [
        -(targets * np.log(_softmax(logits / temperature).clip(1e-300))).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
