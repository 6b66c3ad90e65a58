"""Plain file outputs for downstream tools. Each writer overwrites its folder and reads the data back."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader

from trackmart.operators.joins import skew_join
from trackmart.sources.filesystem import Location
from trackmart.sources.scratch import materialize

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write Parquet files. Dates use the proleptic Gregorian calendar, so those before 1582 round-trip unchanged."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_json_lines(rows: DataFrame, path: str) -> DataFrame:
    """Write newline-delimited JSON. On read-back, a malformed line fails the job instead of being skipped."""
    rows.write.mode("overwrite").options(**_JSON_OPTIONS).json(path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .options(**_JSON_OPTIONS, mode="FAILFAST")
        .json(path)
    )


def write_csv(text_rows: DataFrame, path: str) -> DataFrame:
    """Write string columns as CSV with headers, preserving padding, quotes and newlines. Nulls read back as ''."""
    text_rows.write.mode("overwrite").options(**_CSV_OPTIONS, quoteAll="true").csv(path)
    reader = text_rows.sparkSession.read.schema(text_rows.schema)
    return (
        reader.options(**_CSV_OPTIONS, multiLine="true", mode="FAILFAST")
        .csv(path)
        .fillna("")
    )


def write_text(lines: DataFrame, path: str) -> DataFrame:
    """Write a single-column DataFrame as text files with one line per row."""
    lines.write.mode("overwrite").text(path)
    return lines.sparkSession.read.text(path)


def read_lines_with_location(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read text files recursively, in batch or streaming mode, as `file_name`, `block` offset and `line_text`.

    `file_name` is relative to `folder`, which distinguishes files with the same name in different subfolders.
    """
    depth = urlsplit(Location(spark, folder).uri()).path.count("/")
    relative_path_sql = f"regexp_replace(_metadata.file_path, '^[^/]*(//[^/]*)?+(/[^/]+){{{depth}}}/', '')"
    return reader.text(folder, recursiveFileLookup=True).selectExpr(
        f"url_decode(replace({relative_path_sql}, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS block",
        "value AS line_text",
    )


def assign_line_numbers(raw_lines: DataFrame) -> DataFrame:
    """Convert the output of `read_lines_with_location` to `file_name`, 1-based `line_no` and `line_text`.

    Large files are read as multiple blocks in parallel. Lines get consecutive IDs within their block, so the
    per-file window only needs the blocks' line counts to compute each block's first line number.
    """
    lines = materialize(raw_lines.withColumn("line_id", monotonically_increasing_id()))
    blocks = lines.groupBy("file_name", "block").agg(
        F.min("line_id").alias("first_id"), count("*").alias("lines")
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - col("lines")
    offsets = blocks.select(
        "file_name", "block", (lines_before + 1 - col("first_id")).alias("shift")
    )
    return skew_join(lines, offsets, ["file_name", "block"]).selectExpr(
        "file_name", "line_id + shift AS line_no", "line_text"
    )
