"""Tests that sharing intermediate results between models reduces fact table scans without changing the output."""

from dataclasses import replace
from datetime import date

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.samples import (
    create_input_df,
    item,
    make_poll_pages,
    read_rows,
    scratch_folders,
    write_inputs,
)
from trackmart.models.registry import FACT_TABLE, MODELS
from trackmart.plans import jobs
from trackmart.plans.build import BuildError, build
from trackmart.sources.inputs import TRACK_TABLES, read_input
from trackmart.sources.tables import Table

HIT_TRACK = {
    "track_uri": "hit",
    "track_name": "Hit",
    "artist_names": "Ann, Bo",
    "artist_genres": "pop",
    "label": "Acme",
}


def fail(*frames):
    raise RuntimeError("stopped by the test")


def test_hourly_refresh_avoids_redundant_fact_table_scans(
    spark, tmp_path, warehouse, monkeypatch
):
    files_read, original_replace = {}, Table.replace

    def spy_replace(table, df, *args):
        files_read[table.path] = df.inputFiles()
        return original_replace(table, df, *args)

    def get_consumers(source):
        return {
            path
            for path, files in files_read.items()
            if any(f"/{source}/" in file for file in files)
        }

    monkeypatch.setattr(Table, "replace", spy_replace)
    data_dir = write_inputs(
        tmp_path / "data",
        historic_tracks=[HIT_TRACK] * 50,
        playlist_pages=make_poll_pages(1, 0, [item("new", 60)]),
    )
    scratch_before = scratch_folders(spark)
    assert_rows_equal(
        jobs.hourly_refresh(spark, data_dir, warehouse.root),
        [("pop", 50, None), ("", 1, 60.0)],
    )
    assert get_consumers(FACT_TABLE) == {warehouse.path("genre_artist")}
    assert get_consumers("top_artists_by_popularity") == {
        warehouse.path("top_artists_by_track_count")
    }
    assert scratch_folders(spark) == scratch_before


def test_shared_work_preserves_nulls_empty_strings_and_duplicates(
    spark, awkward_data, tmp_path, warehouse
):
    edge_cases = [
        {},
        HIT_TRACK,
        HIT_TRACK | {"popularity": 2**31 - 1},
        HIT_TRACK | {"popularity": -7, "release_date": date(1, 1, 1)},
        HIT_TRACK
        | {"popularity": 3, "artist_names": "Ann,, Ann ", "artist_genres": ",pop, pop"},
        *(
            HIT_TRACK | {"popularity": 10, column: value}
            for column in HIT_TRACK
            for value in (None, "")
        ),
    ]
    data_dir = write_inputs(
        tmp_path / "data",
        **{
            name: read_rows(awkward_data, name) + edge_cases * 2
            for name in TRACK_TABLES
        },
    )
    model_dfs = build(
        {name: read_input(spark, data_dir, name) for name in TRACK_TABLES},
        MODELS,
        warehouse,
        share_work=True,
    )
    for name in MODELS:
        assert_matches_sql(model_dfs[name], name, data_dir)


def test_model_falls_back_when_reused_model_fails(spark, warehouse, monkeypatch):
    upstream = "top_artists_by_popularity"
    downstream = "top_artists_by_track_count"
    warehouse.table(upstream).replace(
        MODELS[upstream].compute(
            create_input_df(spark, "live_tracks", [{"artist_names": "Stale"}])
        )
    )
    monkeypatch.setitem(MODELS, upstream, replace(MODELS[upstream], compute=fail))
    with pytest.raises(BuildError) as exc_info:
        build(
            {name: create_input_df(spark, name, [HIT_TRACK]) for name in TRACK_TABLES},
            [upstream, downstream],
            warehouse,
            share_work=True,
        )
    assert [*exc_info.value.failures, *exc_info.value.skipped] == [upstream]
    assert_rows_equal(warehouse.table(downstream).read(), [("Ann", 1), ("Bo", 1)])


def test_models_fall_back_when_pre_aggregation_fails(spark, warehouse, monkeypatch):
    monkeypatch.setattr("trackmart.plans.build.track_totals", fail)
    sources = {name: create_input_df(spark, name, [HIT_TRACK]) for name in TRACK_TABLES}
    assert_rows_equal(
        build(sources, ["genre_summary"], warehouse, share_work=True)["genre_summary"],
        [("pop", 2, None)],
    )
