"""Jobs that run each corpus operator on a data directory with production settings, returning one row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    length,
    sha2,
    size,
    transform,
)

from trackmart.llm import warc
from trackmart.llm.decontamination import find_contamination
from trackmart.llm.embedding_dedup import find_embedding_components
from trackmart.llm.frames import utf8_bytes
from trackmart.llm.inputs import (
    LANGUAGE_TEST_FOLD,
    QUALITY_TEST_FOLD,
    in_fold,
    read_table,
    read_training_labels,
)
from trackmart.llm.language import fit_language_model, identify_languages
from trackmart.llm.line_dedup import dedup_lines
from trackmart.llm.minhash import cluster_near_duplicates
from trackmart.llm.mixing import mix_sources
from trackmart.llm.quality import MIN_QUALITY, fit_quality_model, score_quality
from trackmart.llm.secret_scan import BASE_RULES, find_secrets
from trackmart.llm.shingles import MinHashConfig
from trackmart.llm.substring_dedup import dedup_substrings
from trackmart.operators.joins import skew_join
from trackmart.sources.scratch import new_scratch_path, materialize

NEAR_DUPLICATE_CONFIG = MinHashConfig(shingle_words=3, percent=85, halves=20)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in every document.

    `spans` lists all matches as kind:start:end. `base_sha256` hashes only the matches of the three base rules,
    so it stays comparable between runs when rules are added.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates (within two edits) of an earlier line."""
    deduplicated_df = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select("doc_id", "n_lines", "n_exact", "n_near", "text")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark overlap, matching ten consecutive words of an item or a whole shorter item."""
    scanned_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, using revisit records for duplicate payloads, then read back and report each record."""
    index_df = warc.write_archives(
        read_table(spark, data_dir, "pages"),
        output_dir or new_scratch_path(spark, "warc"),
    )
    records_df = warc.read_records(index_df).withColumn(
        "payload_bytes", length("payload").cast("long")
    )
    records_df = materialize(records_df.drop("payload", "url"))
    responses_df = records_df.filter("record_type = 'response'")
    originals_df = responses_df.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", "payload_bytes"
    ).distinct()
    revisits_df = records_df.filter("record_type = 'revisit'").drop("payload_bytes")
    resolved_df = responses_df.unionByName(
        skew_join(revisits_df, originals_df, ["original_id"], "left"), True
    )
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out 20% of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, data_dir))
    ).select(
        "doc_id",
        in_fold(*QUALITY_TEST_FOLD).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's embeddings at cosine similarity >= 0.98 and mark one per cluster as kept."""
    return find_embedding_components(read_table(spark, data_dir, "embeddings"))


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 85% of their three-word shingles and mark one per cluster as kept."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the text removed from each document by deduplicating 50-byte substrings, keeping first occurrences."""
    return dedup_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        length(utf8_bytes()).cast("long").alias("n_bytes"),
        expr(
            "aggregate(removed, 0L, (total, run) -> total + run.end - run.start) AS n_removed"
        ),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 25% of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(*LANGUAGE_TEST_FOLD)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sample count so that sources weighted 3, 1, 2, ... total 150% of the corpus word count."""
    return mix_sources(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
