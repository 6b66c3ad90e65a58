"""Tests for streaming jobs across multiple runs, covering late data and failure recovery."""

from random import Random

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.samples import (
    timestamp_at,
    csv_line,
    get_file_mtimes,
    item,
    append_input_files,
    page,
    make_poll_pages,
    read_rows,
    scratch_folders,
)
from trackmart.cli import discover_jobs
from trackmart.feeds.jobs import historic_load
from trackmart.sources import tables
from trackmart.sources.filesystem import Location
from trackmart.sources.inputs import SCHEMAS, read_input
from trackmart.streaming import jobs, runner

STREAMING_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if job.__module__ == jobs.__name__
}


def stop_after_storing(patch) -> None:
    """Inject a failure after the table commits but before the checkpoint commit, so Spark replays the batch."""

    def failing_catch_up(stream_df, name, warehouse, write_batch):
        def write_then_fail(batch_df, label):
            write_batch(batch_df, label)
            raise RuntimeError("stopped by the test")

        runner.catch_up(stream_df, name, warehouse, write_then_fail)

    patch.setattr(jobs, "catch_up", failing_catch_up)


def stop_before_committing(patch) -> None:
    def fail(path, text):
        raise RuntimeError("stopped by the test")

    patch.setattr(Location, "write_text", fail)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_recovers_without_data_loss_or_duplicates(
    spark, awkward_data, tmp_path, warehouse, monkeypatch, name
):
    stream_sources = ["export_lines", "playlist_pages"] + ["album_details"] * (
        name == "stream_lookup_match"
    )
    rows = {
        source: read_rows(awkward_data, source)
        for source in {*stream_sources, "artist_details", "album_details"}
    }
    for source in stream_sources:
        Random(0).shuffle(rows[source])
    folder = tmp_path / "data"
    data_dir = append_input_files(
        folder,
        **{
            source: rows[source][:25] if source in stream_sources else rows[source]
            for source in rows
        },
    )
    STREAMING_JOBS[name](spark, data_dir, warehouse.root)

    append_input_files(
        folder, **{source: rows[source][25:45] for source in stream_sources}
    )
    for inject_failure in (stop_before_committing, stop_after_storing):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            inject_failure(patch)
            STREAMING_JOBS[name](spark, data_dir, warehouse.root)

    append_input_files(
        folder, **{source: rows[source][45:] for source in stream_sources}
    )
    assert_matches_sql(
        STREAMING_JOBS[name](spark, data_dir, warehouse.root), name, awkward_data
    )


@pytest.mark.parametrize(
    "name", ["stream_live_load", "stream_historic_load", "stream_poll_uptime"]
)
def test_stream_starts_with_empty_source_folders(
    spark, small_data, tmp_path, warehouse, name
):
    folder = tmp_path / "data"
    for source in SCHEMAS:
        (folder / f"{source}.parquet").mkdir(parents=True)
    assert STREAMING_JOBS[name](spark, str(folder), warehouse.root).isEmpty()
    data_dir = append_input_files(
        folder, **{source: read_rows(small_data, source) for source in SCHEMAS}
    )
    assert_matches_sql(
        STREAMING_JOBS[name](spark, data_dir, warehouse.root), name, small_data
    )


def test_rerun_does_not_reprocess_files(spark, small_data, warehouse):
    for _ in range(2):
        assert_matches_sql(
            jobs.stream_poll_uptime(spark, small_data, warehouse.root),
            "stream_poll_uptime",
            small_data,
        )
    assert Location(
        spark, warehouse.path("checkpoints", "poll_uptime", "commits")
    ).names("[0-9]*") == ["0", "1", "2"]


def test_compacted_log_counts_replayed_batch_once(
    spark, small_data, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "LOG_FAN_IN", 2)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        stop_after_storing(patch)
        jobs.stream_poll_uptime(spark, small_data, warehouse.root)
    assert_matches_sql(
        jobs.stream_poll_uptime(spark, small_data, warehouse.root),
        "stream_poll_uptime",
        small_data,
    )
    assert len(warehouse.table("poll_uptime_facts").folders()) == 2


def test_live_load_uses_latest_complete_poll(spark, tmp_path, warehouse):
    def ingest_pages(*pages: dict) -> list[str]:
        data_dir = append_input_files(tmp_path / "data", playlist_pages=list(pages))
        return [
            uri
            for (uri,) in rows_of(
                jobs.stream_live_load(spark, data_dir, warehouse.root), "track_uri"
            )
        ]

    assert ingest_pages(
        *make_poll_pages(1, 0, [item("old")]),
        page(3, 1, [item("new")]),
        page(4, 1, "<made up>", 100),
    ) == ["old"]
    assert ingest_pages(page(5, 1, [], 100)) == ["new"]
    assert ingest_pages(page(6, 1, [item("more")], 100)) == ["old"]
    assert ingest_pages(page(7, 2, [])) == []
    assert rows_of(warehouse.table("unreadable_pages").read(), "page_id", "body") == [
        (4, "<made up>")
    ]


def test_late_pages_retract_threshold_crossing_and_merge_uptime_intervals(
    spark, tmp_path, warehouse
):
    data_dir = append_input_files(
        tmp_path / "data",
        playlist_pages=[page(1, 0, [item("a", 50)]), page(2, 2, [item("a", 51)])],
    )
    assert_rows_equal(
        jobs.stream_popular_crossings(spark, data_dir, warehouse.root),
        [("a", timestamp_at(2), "entered", 50, 51)],
    )
    assert jobs.stream_poll_uptime(spark, data_dir, warehouse.root).count() == 2
    append_input_files(
        tmp_path / "data", playlist_pages=[page(3, 0, [item("a", 70)]), page(4, 1, [])]
    )
    assert_rows_equal(
        jobs.stream_popular_crossings(spark, data_dir, warehouse.root), []
    )
    assert_rows_equal(
        jobs.stream_poll_uptime(spark, data_dir, warehouse.root),
        [("p", timestamp_at(0), timestamp_at(2), 3, 4, 0)],
    )


def test_csv_files_are_streamed_with_line_numbers(spark, tmp_path, warehouse):
    (tmp_path / "export_lines").mkdir()
    for file_name, uris in [("a.csv", "ab"), ("b.csv", "bc")]:
        lines = [csv_line(track_uri=uri) for uri in uris] + ["made-up damage"]
        (tmp_path / "export_lines" / file_name).write_text("\n".join(lines))
        loaded_df = jobs.stream_historic_load(spark, str(tmp_path), warehouse.root)
    assert rows_of(loaded_df, "track_uri") == [("a",), ("b",), ("c",)]
    assert rows_of(
        warehouse.table("rejected_lines").read(), "file_name", "line_no"
    ) == [("a.csv", 3), ("b.csv", 3)]


def test_historic_stream_rejects_table_written_by_another_job(
    spark, small_data, warehouse
):
    historic_load(spark, small_data, warehouse.root)
    with pytest.raises(ValueError, match="another job"):
        jobs.stream_historic_load(spark, small_data, warehouse.root)


@pytest.mark.parametrize(
    "name, table_name",
    [
        ("stream_live_load", "live_tracks"),
        ("stream_track_state", "track_state"),
        ("stream_popular_crossings", "popular_crossings"),
        ("stream_poll_uptime", "poll_uptime"),
    ],
)
def test_single_key_batch_rewrites_one_bucket(
    spark, tmp_path, warehouse, name, table_name
):
    polls = [
        make_poll_pages(4 * n + 2 * hour, hour, [item(f"t{n}", 99 * hour)], f"p{n}")
        for n in range(60)
        for hour in (0, 1)
    ]
    data_dir = append_input_files(tmp_path / "data", playlist_pages=sum(polls, []))
    STREAMING_JOBS[name](spark, data_dir, warehouse.root)
    buckets_before = set(warehouse.table(table_name).folders())
    scratch_before = scratch_folders(spark)
    append_input_files(
        tmp_path / "data", playlist_pages=make_poll_pages(999, 2, [item("t7", 1)], "p7")
    )
    STREAMING_JOBS[name](spark, data_dir, warehouse.root)
    assert (
        len(buckets_before) > 10
        and len(buckets_before - set(warehouse.table(table_name).folders())) == 1
    )
    dimension_count = 2 * (name == "stream_live_load")
    assert len(scratch_folders(spark) - scratch_before) == dimension_count


def test_track_state_batch_writes_one_file_per_bucket(spark, tmp_path, warehouse):
    pages = [
        page(
            n,
            0,
            [item(f"t{n}-{position}", position) for position in range(100)],
            playlist=f"p{n}",
        )
        for n in range(5)
    ]
    assert (
        jobs.stream_track_state(
            spark,
            append_input_files(tmp_path / "data", playlist_pages=pages),
            warehouse.root,
        ).count()
        == 500
    )
    assert {
        len(get_file_mtimes(bucket))
        for bucket in warehouse.table("track_state").folders()
    } == {1}


def test_track_state_handles_empty_batches_nulls_and_duplicates(
    spark, tmp_path, warehouse
):
    def ingest_pages(*pages: dict):
        return jobs.stream_track_state(
            spark,
            append_input_files(tmp_path / "data", playlist_pages=list(pages)),
            warehouse.root,
        )

    # The malformed body is synthetic test data.
    pages_without_tracks = [
        page(1, 0, None),
        page(2, 0, "<made up>"),
        page(3, 0, []),
        page(4, 0, [item(None, 5)]),
    ]
    pages_with_tracks = [
        page(5, 1, [item("a", 7), item("")], playlist=None),
        page(6, 2, [item("a")] * 2),
    ]
    expected = [
        ("a", timestamp_at(1), timestamp_at(2), 2, 7, 7, timestamp_at(1)),
        ("", timestamp_at(1), timestamp_at(1), 1, None, None, None),
    ]
    assert_rows_equal(ingest_pages(*pages_without_tracks), [])
    for pages in (pages_with_tracks * 2, pages_without_tracks, pages_with_tracks):
        assert_rows_equal(ingest_pages(*pages), expected)


def test_track_stays_live_while_in_another_playlist(spark, tmp_path, warehouse):
    data_dir = append_input_files(
        tmp_path / "data",
        playlist_pages=make_poll_pages(1, 0, [item("a"), item(None)])
        + make_poll_pages(3, 0, [item("a")], "q"),
    )
    jobs.stream_live_load(spark, data_dir, warehouse.root)
    append_input_files(
        tmp_path / "data", playlist_pages=make_poll_pages(5, 1, [item("b")])
    )
    assert rows_of(
        jobs.stream_live_load(spark, data_dir, warehouse.root), "track_uri"
    ) == [("a",), ("b",)]
    assert rows_of(read_input(spark, warehouse.root, "live_tracks"), "track_uri") == [
        ("a",),
        ("b",),
    ]
