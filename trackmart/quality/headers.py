"""Validate CSV export headers and count the lines in each header's section."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    array_size,
    coalesce,
    col,
    expr,
    get,
    lit,
    lower,
    transform,
    trim,
    when,
)

from trackmart.feeds.exports import FIELD_COUNT, HEADERS
from trackmart.functions import csv_text
from trackmart.functions.lists import joined
from trackmart.functions.text import ascii_lower
from trackmart.operators.joins import skew_join
from trackmart.operators.rows import with_column_evaluated_once
from trackmart.sources.scratch import materialize

MIN_HEADER_NAMES = FIELD_COUNT // 2
BLOCK_LINES = 100_000

_CANONICAL_NAMES = {name.lower(): name for name in HEADERS.values()}


def validate_headers(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Return one row per header with its missing and misplaced columns and the line count of its section.

    A header is a correctly quoted line containing at least half of the expected column names, ignoring padding
    and ASCII case. Lines before a file's first header are reported as one row with the verdict 'no_header'.
    """
    names = col("names")
    missing, misplaced = [], []
    for position, (name, canonical_name) in enumerate(_CANONICAL_NAMES.items()):
        is_present = array_position(names, name) > 0
        missing.append(when(~is_present, canonical_name))
        misplaced.append(
            when(is_present & ~get(names, position).eqNullSafe(name), canonical_name)
        )

    def format_names(name_columns: list[Column]) -> Column:
        return when(names.isNotNull(), joined(array(*name_columns)))

    return (
        _split_into_sections(_with_header_names(lines), block_lines)
        .withColumns(
            {
                "missing_names": format_names(missing),
                "misplaced_names": format_names(misplaced),
            }
        )
        .selectExpr(
            "file_name",
            "line_no",
            f"""CASE WHEN names IS NULL THEN 'no_header'
                     WHEN missing_names != '' THEN 'missing_columns'
                     WHEN misplaced_names != '' THEN 'misplaced_columns'
                     WHEN array_size(names) > {FIELD_COUNT} THEN 'extra_columns'
                     ELSE 'ok' END AS verdict""",
            "missing_names",
            "misplaced_names",
            "array_size(names) AS field_count",
            "line_count",
        )
    )


def _with_header_names(lines: DataFrame) -> DataFrame:
    """Return each line's location and, for headers, the normalized `names`. Only header candidates are parsed."""
    line = col("line_text")
    match_count = sum(
        col("lowered").contains(name).cast("int") for name in _CANONICAL_NAMES
    )
    fields = transform(
        csv_text.field_values(line), lambda field: ascii_lower(trim(field))
    )
    lowercased = with_column_evaluated_once(lines, "lowered", lower(line))
    is_candidate = (match_count >= MIN_HEADER_NAMES) & csv_text.is_well_quoted(line)
    is_header = (
        array_size(array_intersect("names", lit(list(_CANONICAL_NAMES))))
        >= MIN_HEADER_NAMES
    )
    return with_column_evaluated_once(
        lowercased, "names", when(is_candidate, fields)
    ).select("file_name", "line_no", when(is_header, col("names")).alias("names"))


def _split_into_sections(lines: DataFrame, block_lines: int) -> DataFrame:
    """Split files at each header and return every section's first `line_no`, `names` and `line_count`.

    Headers are forward-filled within blocks of line numbers. Lines before a block's first header inherit the
    last header from earlier blocks, so the per-file window only processes one row per block.
    """
    block_key = ["file_name", "block"]
    block_window = Window.partitionBy(*block_key).orderBy("line_no")
    block_sections = materialize(
        lines.withColumn("block", expr(f"line_no DIV {block_lines}"))
        .withColumn(
            "header_no",
            F.max(expr("IF(names IS NULL, NULL, line_no)")).over(block_window),
        )
        .groupBy(*block_key, "header_no")
        .agg(
            expr("min(line_no) AS line_no"),
            expr("max(names) AS names"),
            expr("count(*) AS lines"),
        )
    )
    prior_blocks = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = block_sections.groupBy(*block_key).agg(
        F.max(F.max("header_no")).over(prior_blocks).alias("carried_no")
    )
    return (
        skew_join(block_sections, carryover, block_key)
        .groupBy("file_name", coalesce("header_no", "carried_no").alias("header_no"))
        .agg(
            expr("min(line_no) AS line_no"),
            expr("max(names) AS names"),
            expr("sum(lines) AS line_count"),
        )
    )
