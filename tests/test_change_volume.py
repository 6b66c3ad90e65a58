"""Test that the change report shuffles few rows while detecting every difference between the stored models."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal
from tests.samples import get_file_mtimes, item, make_poll_pages, write_inputs
from trackmart.models.registry import MODELS
from trackmart.plans import jobs
from trackmart.plans.changes import CHANGE_TYPES, differences
from trackmart.session import temporary_settings


def test_unchanged_historic_rows_are_pruned_before_shuffle(
    spark, tmp_path, warehouse, monkeypatch
):
    unkeyed_dfs = []

    def spy_on_differences(published_df, candidate_df, key, *args):
        unkeyed_dfs.extend([] if key else [published_df, candidate_df])
        return differences(published_df, candidate_df, key, *args)

    monkeypatch.setattr(jobs, "differences", spy_on_differences)
    common_fields = {"artist_names": "Ann", "artist_genres": "pop", "popularity": 60}
    historic = [{"track_uri": str(i % 50), **common_fields} for i in range(100)]
    pages = make_poll_pages(1, 0, [item("0", 60)])
    data_dir = write_inputs(
        tmp_path / "data",
        historic_tracks=historic,
        live_tracks=historic[:2],
        playlist_pages=pages,
    )
    jobs.model_change_report(spark, data_dir, warehouse.root)
    assert max(df.count() for df in unkeyed_dfs) == 2
    for name in [name for name, model in MODELS.items() if not model.key]:
        stored_dfs = [
            warehouse.table(f"{model_set}_{name}").read()
            for model_set in ("published", "candidate")
        ]
        assert_rows_equal(
            warehouse.table(f"candidate_{name}_changes").read(),
            differences(*stored_dfs, ()),
        )


@pytest.mark.parametrize("inputs", ["awkward_data", "empty_data"])
def test_report_counts_match_stored_tables_without_rescanning(
    spark, warehouse, request, inputs
):
    report_df = jobs.model_change_report(
        spark, request.getfixturevalue(inputs), warehouse.root
    )
    assert report_df.inputFiles() == []
    expected = []
    for name in MODELS:
        row_counts = [
            warehouse.table(f"{model_set}_{name}").read().count()
            for model_set in ("published", "candidate")
        ]
        change_counts = Counter()
        for row in (
            warehouse.table(f"candidate_{name}_changes")
            .read()
            .select("change", "copies")
            .collect()
        ):
            change_counts[row.change] += row.copies
        expected.append(
            (
                name,
                *row_counts,
                *(change_counts[change_type] for change_type in CHANGE_TYPES),
            )
        )
    assert_rows_equal(report_df, expected)


def test_compression_defaults_to_zstd_unless_set_in_session(spark, warehouse):
    def write_and_get_codecs(name):
        warehouse.table(name).replace(spark.range(0, 10, 1, 1))
        return {
            pq.read_metadata(file).row_group(0).column(0).compression
            for file in get_file_mtimes(warehouse.path(name))
        }

    assert write_and_get_codecs("plain") == {"ZSTD"}
    with temporary_settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert write_and_get_codecs("chosen") == {"SNAPPY"}
