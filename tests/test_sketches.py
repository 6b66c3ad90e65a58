"""Tests comparing sketch estimates with exact values."""

import math
from collections import Counter, defaultdict

import pytest

from tests.compare import rows_of
from tests.samples import listed, read_tracks
from trackmart.sketches import jobs


@pytest.fixture(params=["awkward_data", "large_data"])
def data(request):
    return request.getfixturevalue(request.param)


def group_by_genre(data_dir: str) -> dict[str, list[dict]]:
    groups = defaultdict(list)
    for row in read_tracks(data_dir):
        for genre in set(listed(row["artist_genres"])):
            groups[genre].append(row)
    return groups


def assert_distinct_counts(
    estimates: list[tuple], groups: dict[str, list[dict]], columns: list[str]
) -> None:
    assert sorted(row[:2] for row in estimates) == sorted(
        (key, len(rows)) for key, rows in groups.items()
    )
    for key, _, *counts in estimates:
        for column, estimate in zip(columns, counts, strict=True):
            exact = len({row[column] for row in groups[key]} - {None})
            assert estimate == pytest.approx(exact, rel=0.05)


def test_approx_genre_reach(spark, data):
    estimates = rows_of(jobs.approx_genre_reach(spark, data))
    assert_distinct_counts(
        estimates, group_by_genre(data), ["track_uri", "album_uri", "added_by"]
    )


def test_approx_additions_rollup(spark, data, warehouse):
    rows_by_period = defaultdict(list)
    for row in read_tracks(data):
        for period_format in ["%Y-%m", "%Y", "all"] if row["added_at"] else []:
            rows_by_period[row["added_at"].strftime(period_format)].append(row)
    estimates = rows_of(jobs.approx_additions_rollup(spark, data, warehouse.root))
    assert_distinct_counts(estimates, rows_by_period, ["track_uri", "added_by"])
    assert (
        warehouse.table("monthly_sketches")
        .read()
        .filter("length(tracks) > 20000")
        .isEmpty()
    )


def test_approx_duration_quantiles(spark, data):
    durations = defaultdict(list)
    for genre, rows in group_by_genre(data).items():
        for row in rows:
            if row["duration_min"] is not None and math.isfinite(row["duration_min"]):
                durations[genre].append(row["duration_min"])
    estimates = rows_of(jobs.approx_duration_quantiles(spark, data))
    assert {row[0]: row[1] for row in estimates} == {
        genre: len(values) for genre, values in durations.items()
    }
    for genre, rows, *quantiles in estimates:
        for probability, estimate in zip([0.1, 0.5, 0.9], quantiles, strict=True):
            assert estimate in durations[genre]
            assert (
                sum(value < estimate for value in durations[genre])
                <= (probability + 0.01) * rows
            )
            assert (
                sum(value <= estimate for value in durations[genre])
                >= (probability - 0.01) * rows
            )


def test_approx_heavy_artists(spark, data):
    counts = Counter(
        name for row in read_tracks(data) for name in listed(row["artist_names"])
    )
    total = counts.total()
    expected = {
        (name, count, total) for name, count in counts.items() if count * 500 >= total
    }
    assert set(rows_of(jobs.approx_heavy_artists(spark, data))) == expected
