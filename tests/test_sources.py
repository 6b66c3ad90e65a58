"""Tests for warehouse tables, file I/O, scratch storage and input readers."""

import gzip
import json
from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal, rows_of
from tests.samples import (
    timestamp_at,
    make_export_rows,
    item,
    append_input_files,
    make_poll_pages,
    scratch_folders,
)
from trackmart.session import LEGACY_CALENDAR, run_concurrently
from trackmart.sources import folders, tables
from trackmart.sources.filesystem import Location
from trackmart.sources.inputs import read_input, fingerprint_input_files
from trackmart.sources.scratch import (
    materialize,
    release,
    scratch_scope,
    get_scratch_dir,
)
from trackmart.sources.warehouse import DATABASE_SETTING, Warehouse


def ids(table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def failing_rows(spark):
    return spark.range(0, 100, 1, 4).selectExpr(
        "IF(id < 90, id, raise_error('lost')) AS id"
    )


def test_replace_and_append(spark, warehouse):
    table = warehouse.table("numbers")
    assert not table.exists()
    for start in (0, 10, 20):
        table.replace(spark.range(start, start + 2))
        assert_rows_equal(
            table.append(spark.range(start + 2, start + 3)), [(start + 2,)]
        )
        assert ids(warehouse.table("numbers")) == [start, start + 1, start + 2]


def test_upsert_rewrites_only_affected_buckets(spark, warehouse):
    table = warehouse.keyed_table("numbers", "id")
    table.replace(spark.range(100))
    buckets_before = set(table.folders())
    table.upsert(spark.range(200, 201), table.touch(spark.range(0, 201, 200)))
    assert ids(warehouse.table("numbers")) == [*range(1, 100), 200]
    assert len(buckets_before) == 16 and len(buckets_before - set(table.folders())) <= 2
    table.upsert(spark.range(0), table.touch(spark.range(300)))
    assert ids(table) == []


def test_log_compaction_limits_folder_count_and_write_amplification(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "LOG_FAN_IN", 3)
    table = warehouse.table("numbers")
    for batch_id in range(14):
        for _ in range(2):
            table.log(spark.range(batch_id, batch_id + 1, 1, 1), f"batch-{batch_id}")
    assert ids(table) == list(range(14))
    assert [spark.read.parquet(folder).count() for folder in table.folders()] == [
        9,
        3,
        1,
        1,
    ]


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    table = warehouse.table("numbers")
    table.replace(spark.range(5, 9))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        getattr(table, write)(failing_rows(spark))
    assert ids(warehouse.table("numbers")) == [0, 1]


@pytest.mark.parametrize("write, expected", [("replace", [5]), ("append", [0, 1, 5])])
def test_interrupted_commit_can_be_retried(
    spark, warehouse, monkeypatch, write, expected
):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    with monkeypatch.context() as patch:
        original_write_text = Location.write_text
        patch.setattr(
            Location,
            "write_text",
            lambda path, text: original_write_text(path, text[:-1]),
        )
        getattr(table, write)(spark.range(5, 6))
    assert ids(table) == [0, 1]
    getattr(table, write)(spark.range(5, 6))
    assert ids(table) == expected


def test_append_with_batch_label_is_idempotent(spark, warehouse):
    table = warehouse.table("numbers")
    for batch_id in (0, 0, 1, 1, 0):
        assert_rows_equal(
            table.append(spark.range(batch_id, batch_id + 1), f"batch-{batch_id}"),
            [(batch_id,)],
        )
    assert ids(table) == [0, 1]


def test_tables_are_published_as_views(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(DATABASE_SETTING, "default")
    table = Warehouse(session, str(tmp_path)).table("published")
    table.replace(session.range(5))
    table.replace(session.range(1))
    table.append(session.range(1, 2))
    assert_rows_equal(spark.sql("SELECT * FROM default.published"), [(0,), (1,)])
    for row_count in (3, 0):
        Warehouse(session, str(tmp_path)).keyed_table("published", "id").replace(
            session.range(row_count)
        )
        assert_rows_equal(
            spark.sql("SELECT * FROM default.published"), spark.range(row_count)
        )


def test_warehouse_rejects_path_traversal_in_table_name(warehouse):
    with pytest.raises(ValueError, match="table name"):
        warehouse.table("../elsewhere")


@pytest.mark.parametrize("write", [folders.write_parquet, folders.write_json_lines])
def test_round_trip_preserves_values(spark, tmp_path, write):
    rows = [
        (
            ' "a"\r\n \\🎵 ',
            date(1, 1, 1),
            datetime(1500, 1, 2, 3, 4, 5, 678_901, UTC),
            0.1 + 0.2,
        ),
        ("", date(1582, 10, 10), timestamp_at(0), float("nan")),
        (None, None, None, None),
    ]
    df = spark.createDataFrame(
        rows, "text string, day date, instant timestamp, number double"
    )
    assert rows_of(write(df, str(tmp_path / "folder"))) == rows_of(df)


def test_csv_round_trip_preserves_fields(spark, tmp_path):
    rows = [
        (' He said "hi", ok ', "two\nlines"),
        ("back\\", '\\"'),
        ("", "\t"),
        ("#", "a\r\nb"),
        ("", ""),
    ]
    df = spark.createDataFrame(
        rows, "`Artist URI(s)` string, other string"
    ).repartition(3)
    assert_rows_equal(folders.write_csv(df, str(tmp_path / "folder")), rows)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 400)]
    folder = tmp_path / "export_lines"
    folder.mkdir()
    (folder / "a+b c.csv").write_text("\r\n".join(lines) + "\r\n", newline="")
    (folder / "packed.csv.gz").write_bytes(gzip.compress(b"one\ntwo"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    expected = make_export_rows(*lines, name="a+b c.csv") + make_export_rows(
        "one", "two", name="packed.csv.gz"
    )
    assert_rows_equal(
        read_input(session, str(tmp_path), "export_lines"),
        [tuple(row.values()) for row in expected],
    )


def test_json_page_body_can_be_string_or_object(spark, tmp_path):
    first, second = make_poll_pages(1, 0, [item("a")])
    (tmp_path / "playlist_pages").mkdir()
    lines = [
        json.dumps(response, default=datetime.isoformat)
        for response in (first, second | {"body": {"items": []}})
    ]
    (tmp_path / "playlist_pages" / "pages.json").write_text("\n".join(lines))
    pages_df = read_input(spark, str(tmp_path), "playlist_pages")
    actual = [
        (polled_at, json.loads(body))
        for _, polled_at, body in rows_of(pages_df, "page_id", "polled_at", "body")
    ]
    assert actual == [
        (timestamp_at(0), {"items": [item("a")]}),
        (timestamp_at(0), {"items": []}),
    ]


def test_missing_input_error_includes_input_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="live_tracks"):
        read_input(spark, str(tmp_path), "live_tracks")


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = materialize(session.range(3)).inputFiles()
    assert files and all(
        tmp_path in Path(uri.removeprefix("file://")).parents for uri in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_cleanup_deletes_only_scratch_folders(spark, tmp_path):
    scratch_before = scratch_folders(spark)
    scratch_df = materialize(spark.range(2))
    external_df = folders.write_parquet(spark.range(3), str(tmp_path / "folder"))
    with scratch_scope():
        run_concurrently(
            spark,
            lambda: materialize(scratch_df),
            lambda: materialize(external_df, replacing=external_df),
        )
    assert (
        scratch_df.count(),
        external_df.count(),
        len(scratch_folders(spark) - scratch_before),
    ) == (2, 3, 1)
    release(scratch_df)
    assert scratch_folders(spark) == scratch_before
    with pytest.raises(PermissionError):
        Location(spark, str(tmp_path)).remove_temporary_folder()


def test_legacy_calendar_rebases_old_dates_on_write(spark, tmp_path):
    session = spark.newSession()
    for name, value in LEGACY_CALENDAR.items():
        session.conf.set(name, value)
    assert_rows_equal(
        folders.write_parquet(
            session.sql("SELECT DATE'1500-01-01' AS day"), str(tmp_path)
        ),
        [(date(1500, 1, 1),)],
    )
    assert pq.read_table(tmp_path).to_pylist() == [{"day": date(1500, 1, 10)}]


def test_input_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "my data" / "live_tracks.parquet").mkdir(parents=True)
    fingerprints = [
        fingerprint_input_files(
            read_input(spark, str(tmp_path / "my data"), "live_tracks")
        )
    ]
    for new_inputs in ({"live_tracks": [{}]}, {}):
        fingerprints.append(
            fingerprint_input_files(
                read_input(
                    spark,
                    append_input_files(tmp_path / "my data", **new_inputs),
                    "live_tracks",
                )
            )
        )
    assert fingerprints[0] != fingerprints[1] == fingerprints[2]
