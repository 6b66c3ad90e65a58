"""Historic feed: parse the lines of dirty CSV exports into typed track rows.

Every step processes lines independently, so it works in both batch and streaming, regardless of file size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim, when

from trackmart.functions import csv_text
from trackmart.functions.numbers import (
    digits_to_double,
    digits_to_int,
    strict_boolean,
    to_minutes,
)
from trackmart.functions.times import parse_iso_date, iso_instant, pad_partial_date
from trackmart.operators.rows import with_column_evaluated_once
from trackmart.schemas import TRACK_COLUMNS

# Maps each track column to its CSV header, in file order.
HEADERS = {
    "track_uri": "Track URI",
    "track_name": "Track Name",
    "artist_uri": "Artist URI(s)",
    "artist_names": "Artist Name(s)",
    "album_uri": "Album URI",
    "album_name": "Album Name",
    "release_date": "Album Release Date",
    "disk_number": "Disc Number",
    "track_number": "Track Number",
    "duration_min": "Track Duration (ms)",
    "explicit": "Explicit",
    "popularity": "Popularity",
    "isrc": "ISRC",
    "added_by": "Added By",
    "added_at": "Added At",
    "artist_genres": "Artist Genres",
    "label": "Label",
    "copyrights": "Copyrights",
}
FIELD_COUNT = len(HEADERS)


def is_valid_record(line: Column) -> Column:
    """Check whether the line has valid quoting and the expected number of fields."""
    return csv_text.has_field_count(line, FIELD_COUNT)


def classify_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed, non-blank lines, classified by the outcome of removing their inner quotes.

    `verdict` is 'repaired', 'bad_quoting', 'too_few_fields' or 'too_many_fields'.
    """
    line = col("line_text")
    repaired = csv_text.drop_inner_quotes(line)
    field_count = when(
        csv_text.is_well_quoted(repaired),
        csv_text.count_terminated_fields(repaired) + 1,
    )
    malformed_lines = lines.filter((trim(line) != "") & ~is_valid_record(line))
    return with_column_evaluated_once(
        malformed_lines, "field_count", field_count
    ).selectExpr(
        "file_name",
        "line_no",
        f"""CASE WHEN field_count IS NULL THEN 'bad_quoting'
                 WHEN field_count < {FIELD_COUNT} THEN 'too_few_fields'
                 WHEN field_count > {FIELD_COUNT} THEN 'too_many_fields'
                 ELSE 'repaired' END AS verdict""",
        "field_count",
        "line_text",
    )


def filter_unrepairable_lines(malformed_lines: DataFrame) -> DataFrame:
    """Return the lines from `classify_malformed_lines` that could not be repaired, which every load rejects."""
    return malformed_lines.filter("verdict != 'repaired'")


def parse_raw_records(lines: DataFrame) -> DataFrame:
    """Parse valid or repairable non-header lines into `file_name` and 18 string fields. Empty fields become null."""
    line = col("line_text")
    repaired = csv_text.drop_inner_quotes(line)
    record = when(is_valid_record(line), line).when(is_valid_record(repaired), repaired)
    field_exprs = [f"fields[{index}] AS {name}" for index, name in enumerate(HEADERS)]
    is_header = col("fields")[0].eqNullSafe(HEADERS["track_uri"])
    return (
        with_column_evaluated_once(lines, "fields", csv_text.field_values(record))
        .filter(col("fields").isNotNull() & ~is_header)
        .selectExpr("file_name", *field_exprs)
    )


def get_cast_expressions() -> dict[str, Column]:
    """Return the cast expression for each field from `parse_raw_records` with a non-string target type."""
    return {
        "release_date": parse_iso_date(trim(pad_partial_date(col("release_date")))),
        "disk_number": digits_to_int("disk_number"),
        "track_number": digits_to_int("track_number"),
        "duration_min": to_minutes(digits_to_double("duration_min")),
        "explicit": strict_boolean(col("explicit")),
        "popularity": digits_to_int("popularity"),
        "added_at": iso_instant(trim("added_at")),
    }


def cast_records(raw_records: DataFrame) -> DataFrame:
    """Cast 18-field string records, as from `parse_raw_records`, to track rows. Unparseable values become null."""
    cast_exprs = get_cast_expressions()
    columns = [
        name if name in cast_exprs else f"trim({name}) AS {name}"
        for name in TRACK_COLUMNS
    ]
    return raw_records.withColumns(cast_exprs).selectExpr(*columns)


def clean_records(lines: DataFrame) -> DataFrame:
    """Return one typed track row per accepted line, without deduplicating."""
    return cast_records(parse_raw_records(lines))


def clean_csv_rows(df: DataFrame) -> DataFrame:
    """Convert a well-formed export, read as strings by Spark's CSV reader, to typed track rows."""
    return cast_records(
        df.selectExpr(
            *[f"nullif(`{header}`, '') AS {name}" for name, header in HEADERS.items()]
        )
    )


def strip_line_quotes(lines: DataFrame) -> DataFrame:
    """Strip stray quotes from each line and count how many were removed."""
    return lines.withColumn(
        "stripped_text", csv_text.strip_stray_quotes("line_text")
    ).selectExpr(
        "file_name",
        "line_no",
        "stripped_text",
        "length(line_text) - length(stripped_text) AS quotes_removed",
    )
