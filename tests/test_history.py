"""Tests for incremental merges with late-arriving, duplicate and out-of-order batches."""

from random import Random

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.samples import timestamp_at, item, page, read_rows, write_inputs
from trackmart.history import jobs


@pytest.mark.parametrize(
    "job, source",
    [
        (jobs.artist_dimension_upsert, "artist_details"),
        (jobs.artist_genre_history, "artist_details"),
        (jobs.popularity_history, "playlist_pages"),
    ],
)
def test_handles_out_of_order_and_duplicate_batches(
    spark, awkward_data, tmp_path, warehouse, job, source
):
    rows = read_rows(awkward_data, source)
    Random(0).shuffle(rows)
    for i, batch in enumerate([rows[:30], rows[35:], rows[30:35], rows[:30]]):
        result_df = job(
            spark,
            write_inputs(tmp_path / str(i), **{source: batch}),
            warehouse.root,
            batches=1,
        )
    assert_matches_sql(result_df, job.__name__, awkward_data)


@pytest.mark.parametrize(
    "job",
    [jobs.artist_dimension_upsert, jobs.artist_genre_history, jobs.popularity_history],
)
def test_single_key_batch_rewrites_one_bucket(spark, tmp_path, warehouse, job):
    def merge_and_list_files(hour: int, keys: list[str]) -> set[str]:
        lookups = [
            {
                "lookup_id": hour,
                "artist_id": key,
                "fetched_at": timestamp_at(hour),
                "genres": [str(hour)],
            }
            for key in keys
        ]
        pages = [page(hour, hour, [item(key, hour) for key in keys])]
        data_dir = write_inputs(
            tmp_path / str(hour), artist_details=lookups, playlist_pages=pages
        )
        return set(job(spark, data_dir, warehouse.root, batches=1).inputFiles())

    initial_files = merge_and_list_files(0, [str(i) for i in range(60)])
    assert (
        len(initial_files) > 10
        and len(initial_files - merge_and_list_files(1, ["7"])) == 1
    )


def test_late_arriving_poll_splits_existing_validity_interval(
    spark, tmp_path, warehouse
):
    def merge_batch(batch_name: str, pages: list[dict]):
        return jobs.popularity_history(
            spark,
            write_inputs(tmp_path / batch_name, playlist_pages=pages),
            warehouse.root,
            1,
        )

    assert_rows_equal(
        merge_batch("first", [page(1, 0, [item("a", 5)]), page(2, 2, [item("a", 5)])]),
        [("a", timestamp_at(0), None, 5, 2)],
    )
    expected = [
        ("a", timestamp_at(0), timestamp_at(1), 5, 1),
        ("a", timestamp_at(1), timestamp_at(2), 9, 1),
        ("a", timestamp_at(2), None, 5, 1),
    ]
    assert_rows_equal(merge_batch("late", [page(3, 1, [item("a", 9)])]), expected)
