"""Tests for model builds and refreshes."""

import os
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from tests.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.samples import (
    START_TIME,
    make_artist_lookups,
    create_input_df,
    item,
    make_poll_pages,
    write_inputs,
)
from trackmart.feeds.jobs import live_load
from trackmart.models import jobs as models
from trackmart.models.registry import FACT_TABLE, MODELS
from trackmart.plans import jobs
from trackmart.plans.build import BuildError
from trackmart.schemas import SchemaMismatchError


def inject_model_failure(monkeypatch, model_name: str) -> None:
    def failing_compute(*inputs):
        return inputs[0].select(raise_error("broken").cast("int").alias("value"))

    monkeypatch.setitem(
        MODELS, model_name, replace(MODELS[model_name], compute=failing_compute)
    )


def test_materialized_models_match_reference_sql(spark, awkward_data, warehouse):
    jobs.build_models(spark, awkward_data, warehouse.root)
    for name in MODELS:
        assert_matches_sql(warehouse.table(name).read(), name, awkward_data)


def test_selected_models_are_built_with_their_dependencies(
    spark, small_data, warehouse
):
    summary_df = jobs.build_models(spark, small_data, warehouse.root, ["track_age"])
    assert rows_of(summary_df, "model") == [(FACT_TABLE,), ("track_age",)]
    summary_df = jobs.build_models(spark, small_data, warehouse.root, ["live_popular"])
    assert rows_of(summary_df, "model") == [("live_popular",)]
    with pytest.raises(ValueError, match="no_such_model"):
        jobs.build_models(spark, small_data, warehouse.root, ["no_such_model"])


def test_build_rejects_input_schema_mismatch(spark, tmp_path):
    data_dir = write_inputs(tmp_path)
    pq.write_table(pa.table({"popularity": ["high"]}), tmp_path / "live_tracks.parquet")
    with pytest.raises(
        SchemaMismatchError, match="live_tracks.*popularity should be int but is string"
    ):
        jobs.build_models(spark, data_dir)


@pytest.mark.parametrize(
    "broken, stale",
    [
        (FACT_TABLE, {FACT_TABLE, "track_age", "genre_summary"}),
        ("track_age", {"track_age"}),
    ],
)
def test_model_failure_skips_only_downstream_models(
    spark, small_data, tmp_path, warehouse, monkeypatch, broken, stale
):
    selected = [FACT_TABLE, "track_age", "genre_summary", "live_popular"]
    new_data_dir = write_inputs(
        tmp_path / "newer", live_tracks=[{"popularity": 60, "artist_genres": "pop"}]
    )
    jobs.build_models(spark, small_data, warehouse.root, selected)
    with monkeypatch.context() as patch, pytest.raises(BuildError) as exc_info:
        inject_model_failure(patch, broken)
        jobs.build_models(spark, new_data_dir, warehouse.root, selected)
    assert {*exc_info.value.failures, *exc_info.value.skipped} == stale
    assert {
        name for name in selected if warehouse.table(name).read().count() > 1
    } == stale
    assert_rows_equal(
        jobs.build_models(spark, new_data_dir, warehouse.root, selected),
        [(name, 1) for name in selected],
    )


def test_full_refresh_skips_models_after_load_failure(spark, tmp_path, warehouse):
    data_dir = write_inputs(tmp_path / "data")
    Path(data_dir, "export_lines.parquet").write_text("made-up damage")
    with pytest.raises(Exception, match="(?i)parquet"):
        jobs.full_refresh(spark, data_dir, warehouse.root)
    assert not any(warehouse.table(name).exists() for name in MODELS)


def test_incremental_update_reads_historic_rows_only_when_they_change(
    spark, tmp_path, warehouse
):
    base_track = {"release_date": START_TIME.date(), "popularity": 10}
    data_dir = write_inputs(
        tmp_path / "data",
        historic_tracks=[base_track | {"artist_genres": "pop"}],
        live_tracks=[base_track | {"artist_genres": "pop, vanishing"}],
        playlist_pages=make_poll_pages(
            1, 0, [item("a", 30, artists=[{"id": "x"}], album={"release_date": "2025"})]
        ),
        artist_details=make_artist_lookups({"x": ["pop"]}),
    )
    assert_rows_equal(
        jobs.genre_by_year_incremental(spark, data_dir, warehouse.root),
        [(2025, "pop", 2, 20.0)],
    )
    # Zero out the file so any read would fail, preserving its size and mtime so it appears unchanged.
    historic_path = Path(data_dir, "historic_tracks.parquet")
    original_stat = historic_path.stat()
    historic_path.write_bytes(bytes(original_stat.st_size))
    os.utime(historic_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert_rows_equal(
        jobs.genre_by_year_incremental(spark, data_dir, warehouse.root),
        [(2025, "pop", 2, 20.0)],
    )

    new_data_dir = write_inputs(
        tmp_path / "grown", historic_tracks=[base_track | {"artist_genres": "pop, new"}]
    )
    historic_path.write_bytes(Path(new_data_dir, historic_path.name).read_bytes())
    expected = [(2025, "pop", 2, 20.0), (2025, "new", 1, 10.0)]
    assert_rows_equal(
        jobs.genre_by_year_incremental(spark, data_dir, warehouse.root), expected
    )


def test_models_read_warehouse_and_catalog_tables_by_name(spark, tmp_path, warehouse):
    data_dir = write_inputs(
        tmp_path / "data", playlist_pages=make_poll_pages(1, 0, [item("polled", 60)])
    )
    live_load(spark, data_dir, warehouse.root, table_name="tonight")
    create_input_df(
        spark, "historic_tracks", [{"track_uri": "archived"}]
    ).write.saveAsTable("default.archive", mode="overwrite")
    jobs.build_models(
        spark,
        warehouse.root,
        warehouse.root,
        [FACT_TABLE],
        "tonight",
        "default.archive",
    )
    assert rows_of(warehouse.table(FACT_TABLE).read(), "track_uri") == [
        ("archived",),
        ("polled",),
    ]
    with pytest.raises(FileNotFoundError, match="historic_tracks"):
        jobs.build_models(spark, warehouse.root, live_table="tonight")


def descending_sort_key(value) -> tuple:
    return (value is None, -(value or 0))


@pytest.mark.parametrize(
    "job, key",
    [
        (models.genre_summary, lambda row: -row.total_tracks),
        (models.genre_by_year, lambda row: (row.release_year, -row.total_tracks)),
        (
            models.genre_artist_popularity,
            lambda row: (row.genre, descending_sort_key(row.genre_popularity)),
        ),
        (
            models.artist_label_relationship,
            lambda row: (
                row.artist_name,
                descending_sort_key(row.release_date and row.release_date.toordinal()),
            ),
        ),
        (
            models.top_artists_by_popularity,
            lambda row: descending_sort_key(row.avg_popularity),
        ),
        (
            models.top_artists_by_track_count,
            lambda row: (-row.track_count, row.artist_name),
        ),
        (models.label_activity, lambda row: (-row.total_tracks, row.label)),
        (models.track_age, lambda row: row.release_year or 0),
    ],
)
def test_model_output_is_sorted(spark, awkward_data, job, key):
    sort_keys = [key(row) for row in job(spark, awkward_data).collect()]
    assert sort_keys == sorted(sort_keys)
