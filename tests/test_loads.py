"""Tests for load job outputs and rerun behavior. All malformed input is synthetic."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from tests.compare import assert_rows_equal, rows_of
from tests.samples import (
    make_artist_lookups,
    timestamp_at,
    csv_line,
    make_export_rows,
    get_file_mtimes,
    item,
    page,
    make_poll_pages,
    write_inputs,
)
from trackmart.feeds import flatten, jobs, loads
from trackmart.feeds.exports import HEADERS
from trackmart.quality import jobs as quality
from trackmart.schemas import TRACK_COLUMNS
from trackmart.sources.inputs import read_input

LINES = [
    csv_line(**HEADERS),
    csv_line(track_uri="a", track_name="Old", release_date="1500"),
    csv_line(
        quote_all=True, track_uri=" a ", track_name="Old", release_date="1500-01-01"
    ),
    "",
    csv_line(track_uri="b", track_name='The "Best" One').replace('""', '"'),
    "c,cut short",
]
EXPECTED_CLEAN_ROWS = [("a", "Old", date(1500, 1, 1)), ("b", "The Best One", None)]


def test_historic_load_stages_quarantines_and_overwrites(spark, tmp_path, warehouse):
    data_dir = write_inputs(tmp_path / "data", export_lines=make_export_rows(*LINES))
    for _ in range(2):
        loaded_df = jobs.historic_load(spark, data_dir, warehouse.root, "old_tracks")
        assert (
            rows_of(loaded_df, "track_uri", "track_name", "release_date")
            == EXPECTED_CLEAN_ROWS
        )
    assert_rows_equal(
        warehouse.table("old_tracks").read(),
        spark.read.parquet(warehouse.path("staged", "old_tracks")),
    )
    rejected_df = spark.read.parquet(warehouse.path("quarantine", "old_tracks"))
    assert_rows_equal(rejected_df, [("a.csv", 6, "too_few_fields", 2, "c,cut short")])


def test_historic_load_reads_csv_files_and_feeds_downstream_jobs(
    spark, tmp_path, warehouse
):
    (tmp_path / "export_lines").mkdir()
    (tmp_path / "export_lines" / "a.csv").write_text(
        "\n".join(LINES), encoding="utf-8-sig"
    )
    jobs.historic_load(spark, str(tmp_path), warehouse.root)
    stored_df = read_input(spark, warehouse.root, "historic_tracks")
    assert (
        rows_of(stored_df, "track_uri", "track_name", "release_date")
        == EXPECTED_CLEAN_ROWS
    )


def test_live_load_uses_latest_complete_poll(spark, tmp_path, warehouse):
    artists = [{"id": "x", "name": "Xi"}, {"id": "unknown"}, {"id": "y", "name": "Ann"}]
    pages = [
        *make_poll_pages(1, 0, [item("gone")]),
        *make_poll_pages(3, 1, [item("superseded")]),
        page(5, 1, [item("a", artists=artists), {"track": None}]),
        page(6, 1, "<html>"),
        page(7, 2, [item("unfinished")]),
    ]
    lookups = make_artist_lookups({"x": ["rock", None, "pop"], "y": ["pop"]})
    data_dir = write_inputs(
        tmp_path / "data", playlist_pages=pages, artist_details=lookups
    )
    loaded_df = jobs.live_load(spark, data_dir, warehouse.root)
    tracks = rows_of(loaded_df, "track_uri", "artist_names", "artist_genres", "label")
    assert tracks == [("a", "Xi, Ann", "pop, rock", None)]

    rejected_df = spark.read.parquet(warehouse.path("quarantine", "live_tracks"))
    expected = [(5, 1, "no_track", None), (6, None, "unreadable", "<html>")]
    assert rows_of(rejected_df, "page_id", "item_index", "reason", "body") == expected
    staged_json = "".join(
        path.read_text()
        for path in get_file_mtimes(warehouse.path("staged", "live_tracks"))
    )
    assert [list(json.loads(line)) for line in staged_json.splitlines()] == [
        TRACK_COLUMNS
    ]


@pytest.mark.parametrize(
    "job, source",
    [(jobs.historic_load, "export_lines"), (jobs.live_load, "playlist_pages")],
)
def test_failed_load_preserves_existing_table(spark, tmp_path, warehouse, job, source):
    data_dir = write_inputs(
        tmp_path / "data",
        export_lines=make_export_rows(*LINES),
        playlist_pages=make_poll_pages(1, 0, [item("a")]),
    )
    rows_before = rows_of(job(spark, data_dir, warehouse.root, "tracks"))
    Path(data_dir, f"{source}.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        job(spark, data_dir, warehouse.root, "tracks")
    assert rows_of(warehouse.table("tracks").read()) == rows_before


def test_historic_append_is_idempotent_and_preserves_existing_files(
    spark, tmp_path, warehouse
):
    existing_rows = [{"track_uri": "a", "track_name": "Kept"}] * 2
    data_dir = write_inputs(
        tmp_path / "data",
        export_lines=make_export_rows(*LINES),
        historic_tracks=existing_rows,
    )
    assert rows_of(
        jobs.historic_append(spark, data_dir, warehouse.root), "track_uri"
    ) == [("b",)]
    mtimes_before = get_file_mtimes(warehouse.path("historic_tracks"))
    assert jobs.historic_append(spark, data_dir, warehouse.root).isEmpty()
    assert (
        mtimes_before.items()
        <= get_file_mtimes(warehouse.path("historic_tracks")).items()
    )
    assert rows_of(warehouse.table("historic_tracks").read(), "track_name") == [
        ("Kept",),
        ("Kept",),
        ("The Best One",),
    ]


def test_live_upsert_is_idempotent(spark, tmp_path, warehouse):
    existing_rows = [
        {"track_uri": "a", "popularity": 1},
        {"track_uri": "a", "popularity": 2},
        {"track_uri": "left"},
    ]
    data_dir = write_inputs(
        tmp_path / "data",
        playlist_pages=make_poll_pages(1, 0, [item("a", 9), item("b", 5)]),
        live_tracks=existing_rows,
    )
    merged_df = jobs.live_upsert(spark, data_dir, warehouse.root)
    expected = [("a", 9, "replaced"), ("b", 5, "inserted"), ("left", None, "kept")]
    assert rows_of(merged_df, "track_uri", "popularity", "merge_action") == expected
    rows_before = rows_of(merged_df, *TRACK_COLUMNS)
    assert rows_of(warehouse.table("live_tracks").read()) == rows_before
    assert (
        rows_of(jobs.live_upsert(spark, data_dir, warehouse.root), *TRACK_COLUMNS)
        == rows_before
    )


def test_reprocessing_one_archive_hour_preserves_other_hours(
    spark, tmp_path, warehouse
):
    def run_archive(
        batch_name: str, pages: list[dict], hour: str | None
    ) -> list[tuple]:
        data_dir = write_inputs(tmp_path / batch_name, playlist_pages=pages)
        return rows_of(
            jobs.page_item_archive(spark, data_dir, warehouse.root, hour),
            "polled_at",
            "track_uri",
        )

    assert run_archive(
        "all", [page(1, 0, [item("a")]), page(2, 1, [item("b")])], None
    ) == [(timestamp_at(0), "a"), (timestamp_at(1), "b")]
    refetched_pages = [page(3, 0, [item("x")]), page(4, 1, [item("y")])]
    assert run_archive("refetched", refetched_pages, "2025-04-30T19") == [
        (timestamp_at(0), "a"),
        (timestamp_at(1), "y"),
    ]
    assert run_archive("emptied", [page(5, 0, [])], "2025-04-30T18") == [
        (timestamp_at(1), "y")
    ]


def test_staged_stripped_lines_match_job_output(spark, awkward_data, warehouse):
    stripped_df = jobs.strip_stray_quotes(spark, awkward_data, warehouse.root)
    assert_rows_equal(
        spark.read.text(warehouse.path("staged", "stripped_exports")),
        stripped_df.select("stripped_text"),
    )


def test_recovered_records_round_trip_through_csv(spark, tmp_path, warehouse):
    fields = {
        "track_uri": " a ",
        "track_name": 'Two, "quoted"\n lines padded ',
        "label": "back\\slash",
    }
    data_dir = write_inputs(
        tmp_path / "data",
        export_lines=make_export_rows(*csv_line(**fields).split("\n")),
    )
    recovered_df = quality.export_broken_records(spark, data_dir, warehouse.root)
    assert_rows_equal(recovered_df, [("a.csv", 1, "a", 2, fields["track_name"])])
    (output_path,) = get_file_mtimes(warehouse.path("staged", "recovered_records"))
    with output_path.open(newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            list(HEADERS.values()),
            [fields.get(name, "") for name in HEADERS],
        ]


def test_recovered_records_are_cleaned_and_appended_once(spark, tmp_path, warehouse):
    records = [
        csv_line(
            track_uri=uri,
            track_name=' Two\n"lines" ',
            popularity="#7",
            release_date="1999",
            label=" ",
        )
        for uri in ("known", "new", " new ", "")
    ]
    lines = make_export_rows(*"\n".join([*records, *LINES]).split("\n"))
    data_dir = write_inputs(
        tmp_path / "data", export_lines=lines, historic_tracks=[{"track_uri": "known"}]
    )
    appended_df = quality.recovered_append(spark, data_dir, warehouse.root)
    expected = [
        (uri, 'Two\n"lines"', 7, date(1999, 1, 1), "", None) for uri in ("new", None)
    ]
    assert_rows_equal(
        appended_df.select(
            "track_uri", "track_name", "popularity", "release_date", "label", "isrc"
        ),
        expected,
    )
    assert quality.recovered_append(spark, data_dir, warehouse.root).isEmpty()
    assert warehouse.table("historic_tracks").read().count() == 3


def test_fragment_that_parses_as_complete_record_is_not_rejoined(spark, tmp_path):
    fragments = csv_line(track_uri="a", track_name="Two\nlines, one comma").split("\n")
    assert quality.export_broken_records(
        spark, write_inputs(tmp_path, export_lines=make_export_rows(*fragments))
    ).isEmpty()


def test_quality_checks_write_failing_rows(spark, tmp_path, warehouse):
    valid_row = {"track_uri": "a", "artist_names": "Ann", "artist_genres": "pop"}
    data_dir = write_inputs(
        tmp_path / "data",
        export_lines=make_export_rows(*LINES),
        playlist_pages=[page(1, 0, '{"items":[')],
        historic_tracks=[valid_row | {"popularity": 950}] * 3,
    )
    for job in (quality.export_rejects, quality.page_rejects, quality.catalog_checks):
        job(spark, data_dir, warehouse.root)
    assert rows_of(
        spark.read.parquet(warehouse.path("quarantine", "export_lines")), "line_no"
    ) == [(6,)]
    assert rows_of(
        spark.read.parquet(warehouse.path("quarantine", "playlist_pages")), "body"
    ) == [('{"items":[',)]
    failing_rows = rows_of(
        warehouse.table("failing_rows").read(),
        "feed",
        "check_name",
        "failing_copies",
        "track_uri",
    )
    assert failing_rows == [
        ("historic", "popularity_range", 3, "a"),
        ("historic", "repeated_row", 2, "a"),
    ]


def test_incremental_live_load_parses_only_new_and_current_pages(
    spark, tmp_path, warehouse, monkeypatch
):
    removed_pages = [page(0, 0, "<gone>", playlist="r")]
    old_pages = [
        *make_poll_pages(1, 0, [item("a"), {"track": None}]),
        page(3, 0, "<html>"),
        *make_poll_pages(4, 0, [item("b")], "q"),
    ]
    new_pages = [
        *make_poll_pages(6, 1, [item("c")]),
        page(8, -5, "<late>", playlist="q"),
    ]
    jobs.live_load(
        spark,
        write_inputs(tmp_path / "old", playlist_pages=removed_pages + old_pages),
        warehouse.root,
    )
    data_dir = write_inputs(tmp_path / "new", playlist_pages=old_pages + new_pages)
    full_load_root = str(tmp_path / "fresh")
    expected_df = jobs.live_load(spark, data_dir, full_load_root)

    parsed_page_ids = []
    original_with_items = loads.with_items

    def with_items_spy(pages_df, *fields):
        parsed_page_ids.append(rows_of(pages_df, "page_id"))
        return original_with_items(pages_df, *fields)

    monkeypatch.setattr(loads, "with_items", with_items_spy)
    assert_rows_equal(jobs.live_load(spark, data_dir, warehouse.root), expected_df)
    assert parsed_page_ids == [[(6,), (7,), (8,)], [(4,), (6,)]]
    assert_rows_equal(
        *(
            spark.read.parquet(f"{root}/quarantine/live_tracks")
            for root in (warehouse.root, full_load_root)
        )
    )


def test_rejects_page_bodies_that_break_out_of_json_wrapper(spark, tmp_path):
    bodies = [
        '{"items":[]}],"x":[1',
        '{"items":[]}],"bodies":[{"items":[]}',
        '{"items":[]},{}',
        '{"items":[]}]}',
        ' {"items":[]} ',
    ]
    data_dir = write_inputs(
        tmp_path,
        playlist_pages=[page(hour, hour, body) for hour, body in enumerate(bodies)],
    )
    assert rows_of(
        quality.poll_completeness(spark, data_dir).filter("is_complete"), "polled_at"
    ) == [(timestamp_at(4),)]
    assert rows_of(quality.page_rejects(spark, data_dir), "page_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_same_file_name_in_different_subdirectories_does_not_collide(
    spark, tmp_path, warehouse
):
    for day in (1, 2):
        (partition_dir := tmp_path / "my feeds" / "export_lines" / f"day={day}").mkdir(
            parents=True
        )
        (partition_dir / "a.csv").write_text("\n".join(LINES))
    jobs.historic_load(spark, str(tmp_path / "my feeds"), warehouse.root)
    rejected_df = spark.read.parquet(warehouse.path("quarantine", "historic_tracks"))
    assert rows_of(rejected_df, "file_name", "line_no") == [
        ("day=1/a.csv", 6),
        ("day=2/a.csv", 6),
    ]


@pytest.mark.parametrize("hour", [None, "2025-04-30T18"])
def test_failed_rerun_preserves_archived_hour(
    spark, tmp_path, warehouse, monkeypatch, hour
):
    data_dir = write_inputs(tmp_path / "data", playlist_pages=[page(1, 0, [item("a")])])
    jobs.page_item_archive(spark, data_dir, warehouse.root)
    original_archived_items = flatten.archived_items
    error_col = raise_error("lost").cast("string")
    monkeypatch.setattr(
        flatten,
        "archived_items",
        lambda pages_df: original_archived_items(pages_df).withColumn(
            "isrc", error_col
        ),
    )
    with pytest.raises(Exception, match="lost"):
        jobs.page_item_archive(spark, data_dir, warehouse.root, hour)
    assert rows_of(warehouse.table("page_items").read(), "track_uri") == [("a",)]


def test_stripped_lines_are_written_in_order(spark, tmp_path, warehouse):
    lines = make_export_rows(*"12345678") + make_export_rows(*"abcd", name="b.csv")
    jobs.strip_stray_quotes(
        spark, write_inputs(tmp_path / "data", export_lines=lines[::-1]), warehouse.root
    )
    output_text = "".join(
        path.read_text()
        for path in sorted(
            get_file_mtimes(warehouse.path("staged", "stripped_exports"))
        )
    )
    assert output_text.split() == list("12345678abcd")
