"""Report data lost when cleaning the CSV exports, and recover records where possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    min_by,
    when,
)

from trackmart.feeds.exports import (
    HEADERS,
    is_valid_record,
    parse_raw_records,
    get_cast_expressions,
)
from trackmart.functions import csv_text
from trackmart.operators.rows import with_column_evaluated_once

# SQL conditions that flag values which parsed successfully but were altered in the process.
_ALTERED_CONDITIONS = {
    "release_date": "length(release_date) IN (4, 7)",
    "disk_number": "disk_number RLIKE '[^0-9]'",
    "track_number": "track_number RLIKE '[^0-9]'",
    "duration_min": "duration_min RLIKE '[^0-9.]'",
    "explicit": "false",
    "popularity": "popularity RLIKE '[^0-9]'",
    "added_at": "false",
}


def field_quality(lines: DataFrame) -> DataFrame:
    """Count empty, invalid and altered values in accepted records, per file and typed field."""
    outcome_exprs = [
        f"""CASE WHEN {name} IS NULL THEN 'empty' WHEN typed_{name} IS NULL THEN 'invalid'
                 WHEN {is_altered} THEN 'altered' ELSE 'sound' END AS {name}"""
        for name, is_altered in _ALTERED_CONDITIONS.items()
    ]
    return (
        parse_raw_records(lines)
        .withColumns(
            {
                f"typed_{name}": cast_expr
                for name, cast_expr in get_cast_expressions().items()
            }
        )
        .selectExpr("file_name", *outcome_exprs)
        .unpivot("file_name", list(_ALTERED_CONDITIONS), "field_name", "outcome")
        .groupBy("file_name", "field_name")
        .agg(
            expr("count(*) AS records"),
            expr("count_if(outcome = 'empty') AS empty_count"),
            expr("count_if(outcome = 'invalid') AS invalid_count"),
            expr("count_if(outcome = 'altered') AS altered_count"),
        )
    )


def recover_broken_records(lines: DataFrame) -> DataFrame:
    """Recover records split in two by a newline in a quoted field, returning their 18 values as `fields`.

    Only lines that could be the first or second half of a record are shuffled. They are joined on line
    number, which avoids sorting a whole file in one task.
    """
    line = col("line_text")
    invalid_lines = lines.filter(~is_valid_record(line))
    heads = invalid_lines.filter(csv_text.ends_inside_quotes(line)).withColumnRenamed(
        "line_text", "head"
    )
    tails = invalid_lines.filter(csv_text.starts_inside_quotes(line)).selectExpr(
        "file_name", "line_no - 1 AS line_no", "line_text AS tail"
    )
    record_text = concat_ws("\n", "head", "tail")
    recovered = heads.join(tails, ["file_name", "line_no"]).filter(
        is_valid_record(record_text)
    )
    return with_column_evaluated_once(
        recovered, "fields", csv_text.field_values(record_text)
    ).select(
        "file_name",
        "line_no",
        "fields",
        (csv_text.count_terminated_fields(col("head")) + 1).alias("broken_field"),
    )


def to_export_format(recovered: DataFrame) -> DataFrame:
    """Convert the output of `recover_broken_records` to the export file schema."""
    return recovered.selectExpr(
        *[f"fields[{index}] AS `{name}`" for index, name in enumerate(HEADERS.values())]
    )


def broken_record_report(recovered: DataFrame) -> DataFrame:
    """Report the file, line and field where each record from `recover_broken_records` was split."""
    return recovered.selectExpr(
        "file_name",
        "line_no",
        "nullif(trim(fields[0]), '') AS track_uri",
        "broken_field",
        "fields[broken_field - 1] AS field_text",
    )


def header_report(lines: DataFrame) -> DataFrame:
    """Report each file's header count, unexpected header count and first unexpected header.

    The loaders read fields by position, so they would misread a file with reordered columns. A line counts
    as a header if its fields include more than half of the expected column names.
    """
    line = col("line_text")
    expected_header = lit(list(HEADERS.values()))
    fields = when(csv_text.is_well_quoted(line), csv_text.field_values(line))
    is_header = (
        array_size(array_intersect("fields", expected_header)) > len(HEADERS) / 2
    )
    unexpected_line_no = when(
        is_header & (col("fields") != expected_header), col("line_no")
    )
    return (
        with_column_evaluated_once(lines, "fields", fields)
        .groupBy("file_name")
        .agg(
            count_if(is_header).alias("header_lines"),
            count(unexpected_line_no).alias("unexpected_headers"),
            F.min(unexpected_line_no).alias("first_unexpected_line"),
            min_by(line, unexpected_line_no).alias("first_unexpected_text"),
        )
    )
