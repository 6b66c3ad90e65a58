"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

Each stage takes the Spark session, the previous stage's output, and the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trackmart.llm.classes import deduplicate_by_component
from trackmart.llm.decontamination import find_contamination, remove_contamination
from trackmart.llm.frames import apply_text_transform
from trackmart.llm.inputs import read_table, read_training_labels
from trackmart.llm.line_dedup import dedup_lines
from trackmart.llm.minhash import cluster_near_duplicates
from trackmart.llm.mixing import mix_sources, explode_copies
from trackmart.llm.quality import MIN_QUALITY, fit_quality_model, score_quality
from trackmart.sources.scratch import materialize, scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. If no document is labelled, keep them all."""
    model = fit_quality_model(docs, read_training_labels(spark, sf_dir))
    return apply_text_transform(
        docs, lambda df: score_quality(df, model).filter(col("score") >= MIN_QUALITY)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines, dropping documents that become blank as a result."""
    return apply_text_transform(
        docs,
        lambda df: dedup_lines(df).filter(r"n_exact + n_near = 0 OR text RLIKE '\\S'"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row of each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return deduplicate_by_component(docs, cluster_near_duplicates(docs))


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that match a benchmark item. Drop a document if more than half of its words match."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return apply_text_transform(
        docs,
        lambda df: remove_contamination(
            find_contamination(df, benchmark_df, across_cuts=True)
        ),
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix: one row per sampled `copy` of a document, with its source's statistics."""
    return explode_copies(mix_sources(docs))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(keep_last=True):
            docs = materialize(stage(spark, docs, sf_dir), replacing=docs)
    return docs
