"""Readers for the corpus tables in a data directory, and the test folds held out from training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

# Each fold is a (remainder, divisor) pair selecting documents where crc32(doc_id) % divisor == remainder.
QUALITY_TEST_FOLD = (0, 5)
LANGUAGE_TEST_FOLD = (2, 4)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~in_fold(*QUALITY_TEST_FOLD))


def in_fold(remainder: int, divisor: int) -> Column:
    """Return whether a document belongs to the fold. Always false for a null `doc_id`."""
    return (crc32(col("doc_id").cast("string")) % divisor).eqNullSafe(remainder)
