"""Canonicalize variant spellings of record labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lower, regexp_replace, trim

from trackmart.operators.joins import skew_join

# Legal entity suffixes that are ignored when comparing label names.
COMPANY_SUFFIXES = ("inc", "ltd", "llc")


def label_key(label: Column | str) -> Column:
    """Build a match key by lowercasing the label and removing punctuation and a trailing company suffix."""
    normalized = trim(regexp_replace(lower(label), r"[^\p{L}\p{M}\p{Nd}]+", " "))
    return regexp_replace(normalized, rf" (?:{'|'.join(COMPANY_SUFFIXES)})\z", "")


def canonicalize_labels(tracks: DataFrame) -> DataFrame:
    """Return each label with its match key, its row count and the most frequent spelling for that key."""
    label_counts = (
        tracks.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(count("*").alias("row_count"))
        .withColumn("label_key", label_key("label"))
    )
    preferred_labels = label_counts.groupBy("label_key").agg(
        expr("min_by(label, struct(-row_count, label)) AS preferred_label")
    )
    label_mapping = skew_join(label_counts, preferred_labels, ["label_key"])
    return label_mapping.select("label", "label_key", "preferred_label", "row_count")
