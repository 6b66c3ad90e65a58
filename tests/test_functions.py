"""Tests for column expressions. All malformed values are synthetic."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, size

from tests.compare import plain
from trackmart.functions import csv_text, lists, numbers, times


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, cases: dict):
        input_df = spark.createDataFrame([(text,) for text in cases], "text string")
        assert {
            text: plain(value)
            for text, value in input_df.select("text", column_fn(col("text"))).collect()
        } == cases

    return assert_outputs


def test_list_splitting_preserves_empty_elements_and_tabs(check):
    check(
        lists.pieces,
        {
            "a, b": ("a", "b"),
            "a,,a,": ("a", "", "a", ""),
            "": ("",),
            " \ta ": ("\ta",),
            None: None,
        },
    )
    check(lists.piece_count, {"a, b": 2, "": 1, ",": 2, None: None})
    check(lists.distinct_pieces, {"a,, a,A": ("a", "A"), "": ()})
    check(lists.first_piece, {" a ,b": "a", ",b": "", None: None})


def test_sorted_set_orders_by_code_point(check):
    check(
        lambda text: lists.joined(lists.sorted_set(lists.pieces(text))),
        {"🎵,Ａ,b,B,b": "B, b, Ａ, 🎵", None: ""},
    )


def test_format_copyrights(spark):
    notices = [([("C", "x"), (None, "y"), ("P", None), None],), ([],), (None,)]
    notices_df = spark.createDataFrame(
        notices, "notices array<struct<type: string, text: string>>"
    )
    assert [
        row[0]
        for row in notices_df.select(lists.format_copyrights("notices")).collect()
    ] == ["C x,  y, P ,  ", "", None]


def test_parses_numbers_from_digits(check):
    check(
        numbers.digits_to_int,
        {
            "#12": 12,
            "7.0": 70,
            "-3": 3,
            "0" * 30 + "7": 7,
            "2147483648": None,
            "٣": None,
        },
    )
    check(
        numbers.digits_to_double,
        {
            "215,000.5 ms": 215000.5,
            "1.": 1.0,
            ".": None,
            "1.2.3": None,
            "9" * 400: None,
        },
    )


def test_strict_boolean(check):
    check(
        numbers.strict_boolean,
        {"true": True, "false": False, "TRUE": None, "true ": None, None: None},
    )


def test_parses_full_and_partial_dates(check):
    valid = {
        "1999": date(1999, 1, 1),
        "1999-05": date(1999, 5, 1),
        "0001": date.min,
        "1582-10-10": date(1582, 10, 10),
    }
    invalid = [
        "0000",
        "unknown",
        "2023-02-30",
        "1999-5-6",
        "1999-05-06\n",
        "1999-05-06T00",
        "",
        None,
    ]
    check(
        lambda text: times.parse_iso_date(times.pad_partial_date(text)),
        valid | dict.fromkeys(invalid),
    )


def test_parses_iso_timestamps(check):
    times_of_day = {
        "": (0, 0),
        "T03": (3, 0),
        "T03:04Z": (3, 4),
        " 03:04:05": (3, 4, 5),
        "T03:04:05.25": (3, 4, 5, 250_000),
        "T03:04:05,5Z": (3, 4, 5, 500_000),
        "T03:04:05.1234567Z": (3, 4, 5, 123_456),
        "T08:34:05+05:30": (3, 4, 5),
        "T010405-0200": (3, 4, 5),
        "T04:04+01": (3, 4),
    }
    valid = {
        f"2024-01-02{text}": datetime(2024, 1, 2, *parts, tzinfo=UTC)
        for text, parts in times_of_day.items()
    }
    invalid = [
        "2024",
        "2024-01",
        "2024-01-02T",
        "2024-01-02T25:00:00Z",
        "2024-02-30",
        "2024-01-02Z",
        "now",
        None,
    ]
    check(
        times.iso_instant,
        valid
        | dict.fromkeys([*invalid, "2024-01-02 03:04:05 Europe/Paris", "0000-01-01"]),
    )


def test_formats_hour_partition_before_unix_epoch(check):
    check(
        lambda text: times.format_hour_partition(times.iso_instant(text)),
        {"1969-12-31T23:59:59.5Z": "1969-12-31T23"},
    )


def test_csv_quoting(check):
    well_quoted = dict.fromkeys(['a"b,"c,""d""",', '""', "", 'a\\,"\\"'], True)
    check(
        csv_text.is_well_quoted,
        well_quoted | dict.fromkeys(['"a"b', '"a', '"a""', '"a"\n'], False),
    )
    check(csv_text.field_values, {'a""b,"c,""d""",,""': ('a""b', 'c,"d"', None, None)})


def test_very_long_csv_lines(check):
    check(
        lambda line: size(csv_text.field_values(line)),
        {'"' + 'a""' * 50_000 + '",' + "," * 50_000: 50_002},
    )
    check(csv_text.is_well_quoted, {'"' + 'a""' * 50_000: False, "a," * 50_000: True})


def test_repairs_malformed_csv_quotes(check):
    check(
        csv_text.drop_inner_quotes,
        {'"a "b" c",d': '"a b c",d', 'a"b"c': "abc", '"a"",b': '"a",b'},
    )
    check(
        csv_text.strip_stray_quotes,
        {
            'a"b"c': 'ab"c',
            '"a","b"': 'a","b',
            'x,"y",z': 'x,"y",z',
            '🎵"🎵"x': '🎵🎵"x',
        },
    )
