"""Tests for table maintenance jobs: enrichment, retention, the legacy export and the change report."""

from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal, rows_of
from tests.samples import (
    make_artist_lookups,
    timestamp_at,
    get_file_mtimes,
    create_input_df,
    item,
    page,
    make_poll_pages,
    write_inputs,
)
from trackmart.feeds.jobs import (
    historic_enrichment,
    legacy_calendar_export,
    live_load,
    page_log_retention,
)
from trackmart.plans.changes import differences
from trackmart.plans.jobs import model_change_report
from trackmart.schemas import TRACK_COLUMNS
from trackmart.sources.tables import Table

PAGES = [
    *make_poll_pages(1, 0, [item("old")]),
    page(3, 1, [item("first try")]),
    *make_poll_pages(4, 1, [item("now")]),
    page(6, 1, None),
    page(7, 2, [item("next")]),
    page(8, 0, [item("never complete")], playlist="q"),
]


def inject_commit_failure(monkeypatch, table_name: str) -> None:
    """Make subsequent writes to the table fail after writing their data files but before committing."""
    original_commit = Table._commit

    def failing_commit(table, manifest):
        if table.path.endswith(table_name):
            raise InterruptedError
        original_commit(table, manifest)

    monkeypatch.setattr(Table, "_commit", failing_commit)


def test_enrichment_fills_only_blanks_and_recovers_from_failed_commit(
    spark, tmp_path, warehouse, monkeypatch
):
    known_uris = {
        "artist_uri": " music:artist:b ,music:artist:a",
        "album_uri": "music:album:x",
    }
    notices = [{"type": "C", "text": "Holder"}]
    data_dir = write_inputs(
        tmp_path / "data",
        historic_tracks=[
            *[{"track_name": "blank", "artist_genres": " ", "label": "", **known_uris}]
            * 2,
            {
                "track_name": "set",
                "artist_genres": "\t",
                "label": "Own",
                "copyrights": "own",
                **known_uris,
            },
            {
                "track_name": "no prefix",
                "artist_uri": "a",
                "album_uri": "x",
                "label": " ",
            },
            {
                "track_name": "withdrawn",
                "artist_uri": "music:artist:A",
                "album_uri": "music:album:y",
            },
        ],
        artist_details=make_artist_lookups({"a": ["rock", None, "Pop"], "b": ["rock"]}),
        album_details=[
            {
                "lookup_id": 1,
                "album_id": "x",
                "fetched_at": timestamp_at(0),
                "label": "X",
                "copyrights": notices,
            },
            {"lookup_id": 2, "album_id": "y", "fetched_at": timestamp_at(1)},
            {
                "lookup_id": 3,
                "album_id": "y",
                "fetched_at": timestamp_at(0),
                "label": "Earlier",
            },
        ],
    )
    table = warehouse.seeded_table("historic_tracks", data_dir)
    rows_before = rows_of(table.read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch, "historic_tracks")
        historic_enrichment(spark, data_dir, warehouse.root)
    assert_rows_equal(table.read(), rows_before)

    columns = ["track_name", "artist_genres", "label", "copyrights", "filled_count"]
    expected = [
        *[("blank", "Pop, rock", "X", "C Holder", 3)] * 2,
        ("set", "\t", "Own", "own", 0),
        ("no prefix", None, " ", None, 0),
        ("withdrawn", None, None, None, 0),
    ]
    assert_rows_equal(
        historic_enrichment(spark, data_dir, warehouse.root).select(columns), expected
    )
    assert table.read().columns == list(TRACK_COLUMNS)
    assert_rows_equal(
        historic_enrichment(spark, data_dir, warehouse.root).select(columns),
        [(*row[:-1], 0) for row in expected],
    )


@pytest.mark.parametrize("stopped", ["page_archive", "page_log"])
def test_retention_does_not_lose_or_duplicate_pages_after_failed_commit(
    spark, tmp_path, warehouse, monkeypatch, stopped
):
    data_dir = write_inputs(tmp_path / "data", playlist_pages=PAGES)
    page_log = warehouse.seeded_table("page_log", data_dir, "playlist_pages")
    archive = warehouse.table("page_archive")
    archived_page = page(0, -1, "archived long ago")
    archive.replace(create_input_df(spark, "playlist_pages", [archived_page]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch, stopped)
        page_log_retention(spark, data_dir, warehouse.root)

    statuses = [
        "expired",
        "expired",
        "superseded",
        "current",
        "current",
        "unreadable",
        "pending",
        "pending",
    ]
    assert_rows_equal(
        page_log_retention(spark, data_dir, warehouse.root).select("page_id", "status"),
        enumerate(statuses, 1),
    )
    assert rows_of(page_log.read(), "page_id") == [(4,), (5,), (7,), (8,)]
    assert_rows_equal(
        page_log.read().unionByName(archive.read()),
        create_input_df(spark, "playlist_pages", [archived_page, *PAGES]),
    )


def test_retention_is_idempotent_and_preserves_live_load_output(
    spark, awkward_data, warehouse
):
    page_log_retention(spark, awkward_data, warehouse.root)
    mtimes_before = get_file_mtimes(warehouse.root)
    assert rows_of(
        page_log_retention(spark, awkward_data, warehouse.root)
        .select("stored_in")
        .distinct()
    ) == [("log",)]
    assert get_file_mtimes(warehouse.root) == mtimes_before
    assert_rows_equal(
        live_load(spark, awkward_data, warehouse.root, page_table="page_log"),
        live_load(spark, awkward_data),
    )


def test_legacy_export_preserves_calendar_dates_in_any_time_zone(
    spark, tmp_path, warehouse
):
    expected_by_date = {
        date(1, 1, 1): ("0001-01-01", -719164),
        date(1500, 2, 28): ("1500-02-28", -171597),
        date(1500, 3, 1): ("1500-03-01", -171595),
        date(1582, 10, 4): ("1582-10-04", -141428),
        date(1582, 10, 5): ("1582-10-15", -141427),
        date(1582, 10, 14): ("1582-10-15", -141427),
        date(2000, 1, 1): ("2000-01-01", 10957),
    }

    def to_late_evening_utc(day: date) -> datetime:
        return datetime(day.year, day.month, day.day, 23, 30, tzinfo=UTC)

    tracks = [
        {
            "track_name": str(day),
            "release_date": day,
            "added_at": to_late_evening_utc(day),
        }
        for day in expected_by_date
    ]
    data_dir = write_inputs(tmp_path / "data", historic_tracks=[*tracks, {}])
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    settings_before = session.conf.getAll
    exported = legacy_calendar_export(session, data_dir, warehouse.root)
    assert session.conf.getAll == settings_before

    same_day_expr = "floor(unix_seconds(added_at) / 86400) <=> unix_date(release_date)"
    assert_rows_equal(
        exported.selectExpr(
            "track_name", "string(release_date)", "stored_release_day", same_day_expr
        ),
        [
            (None, None, None, True),
            *[
                (str(day), *expected, True)
                for day, expected in expected_by_date.items()
            ],
        ],
    )
    arrow_table = pq.read_table(
        warehouse.path("staged", "legacy_calendar"), columns=list(tracks[0])
    ).drop_null()
    raw_rows = zip(
        arrow_table["track_name"],
        arrow_table["release_date"].cast("int32"),
        arrow_table["added_at"].cast("int64"),
    )
    for name, day, micros in ((value.as_py() for value in row) for row in raw_rows):
        expected_date, expected_epoch_day = expected_by_date[date.fromisoformat(name)]
        assert day == micros // 86_400_000_000 == expected_epoch_day
        assert expected_date != name or micros % 86_400_000_000 == 84_600_000_000
    assert len(arrow_table) == len(expected_by_date)


def test_differences_compares_by_key_or_as_multisets(spark):
    schema = "name string, total int, average double"
    old = [
        (None, 1, 1.0),
        ("close", 1, 1.0),
        ("far", 1, 1.0),
        ("lost", 1, 1.0),
        ("gone", None, None),
    ]
    new = [
        (None, 2, 1.0),
        ("close", 1, 1 + 1e-10),
        ("far", 1, 1 + 1e-8),
        ("lost", 1, None),
        ("Gone", None, None),
    ]
    changes = differences(
        spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), ["name"]
    )
    assert_rows_equal(
        changes.select("name", "change"),
        [
            (None, "changed"),
            ("far", "changed"),
            ("lost", "changed"),
            ("gone", "removed"),
            ("Gone", "added"),
        ],
    )
    versions = ([None, None, None, "a", "b"], [None, "a", "a", "b"])
    multisets = [
        spark.createDataFrame([(name,) for name in names], "name string")
        for names in versions
    ]
    assert_rows_equal(
        differences(*multisets, []), [(None, "removed", 2), ("a", "added", 1)]
    )


def test_change_report_writes_both_model_sets_under_given_names(
    spark, tmp_path, warehouse
):
    live_rows = [{"track_uri": "old", "popularity": 60}] * 2
    data_dir = write_inputs(
        tmp_path / "data",
        live_tracks=live_rows,
        playlist_pages=make_poll_pages(1, 0, [item("new", 70)]),
    )
    report = model_change_report(
        spark, data_dir, warehouse.root, "today", "past", "tomorrow", "shown", "tried"
    )
    assert_rows_equal(
        report.filter("model LIKE '%popular'"),
        [("historic_popular", 0, 0, 0, 0, 0), ("live_popular", 2, 1, 1, 2, 0)],
    )
    assert (
        rows_of(warehouse.table("shown_live_popular").read(), "track_uri")
        == [("old",)] * 2
    )
    assert rows_of(warehouse.table("tried_live_popular").read(), "track_uri") == [
        ("new",)
    ]
    changes = warehouse.table("tried_live_popular_changes").read()
    assert rows_of(changes, "track_uri", "change", "copies") == [
        ("new", "added", 1),
        ("old", "removed", 2),
    ]
    assert not warehouse.table("live_tracks").exists()


@pytest.mark.parametrize(
    "names", [{"candidate_set": "Published"}, {"candidate_table": "live_tracks"}]
)
def test_change_report_rejects_candidate_with_published_name(spark, empty_data, names):
    with pytest.raises(ValueError, match="different names"):
        model_change_report(spark, empty_data, **names)
