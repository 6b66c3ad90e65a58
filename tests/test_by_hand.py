"""Test jobs against hand-computed results on small synthetic inputs covering ties, nulls and boundary values."""

import math
from datetime import UTC, date, datetime, timedelta

import pytest

from tests.compare import assert_rows_equal
from tests.samples import (
    make_artist_lookups,
    timestamp_at,
    csv_line,
    make_export_rows,
    item,
    page,
    make_poll_pages,
    write_inputs,
)
from trackmart.cli import discover_jobs
from trackmart.feeds.exports import HEADERS

SECOND_IN_HOURS = 1 / 3600


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: discover_jobs()[job_name](
        spark, write_inputs(tmp_path / job_name, **tables)
    )


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_lookups(columns: str, *rows: tuple) -> list[dict]:
    return [
        row | {"lookup_id": lookup_id}
        for lookup_id, row in enumerate(table(columns, *rows))
    ]


def year(calendar_year: int) -> date:
    return date(calendar_year, 1, 1)


def day(offset_days: float) -> datetime:
    """Return the timestamp `offset_days` days after 2020-01-01 00:00 UTC."""
    return datetime(2020, 1, 1, tzinfo=UTC) + timedelta(days=offset_days)


def test_union_and_explode_models(run):
    columns = "track_name artist_names artist_genres"
    tables = {
        "live_tracks": table(columns, (" T ", "A, ", "pop"), (None, None, "Pop")),
        "historic_tracks": table(
            columns,
            (" T ", "B", "pop,, pop\t"),
            ("U", "C", None),
            ("U", "C", None),
            ("V", "", ""),
        ),
    }
    all_rows = [tuple(row.values()) for rows in tables.values() for row in rows]
    assert_rows_equal(run("combine_tracks", **tables).select(columns.split()), all_rows)
    assert_rows_equal(
        run("genre_combined", **tables),
        [(" T ", "pop"), (" T ", "pop\t"), (None, "Pop")],
    )
    assert_rows_equal(
        run("genre_artist", **tables).select("genre", "artist_name"),
        [("pop", "A"), ("pop", ""), ("pop", "B"), ("", "B"), ("pop\t", "B"), ("", "")],
    )
    assert_rows_equal(
        run("track_genre_rows", **tables).select(
            "genre_position", "genre_count", "genre"
        ),
        [(1, 3, "pop"), (2, 3, ""), (3, 3, "pop\t"), (1, 1, "")],
    )


def test_collaboration_titles_use_first_artist_rows(run):
    rows = table(
        "track_uri artist_names track_name",
        ("1", "Ann, Ann", "b"),
        ("1", "Ann", "Z"),
        ("1", "Bo", "only with Bo"),
        ("2", "Bo,Ann", "b"),
        ("3", "ann, ", None),
        (None, "Ann, Cy", "no track"),
    )
    assert_rows_equal(
        run("artist_collab", live_tracks=rows, historic_tracks=rows),
        [("Ann", "Bo", 2, "Z, b"), ("", "ann", 1, None)],
    )


def test_export_field_quality(run):
    lines = make_export_rows(
        csv_line(**HEADERS),
        *[
            csv_line(
                release_date="1999",
                popularity="#7",
                explicit="TRUE",
                duration_min="215,000",
            )
        ]
        * 2,
        csv_line(
            release_date="2023-02-30",
            popularity="n/a",
            explicit="true",
            disk_number="1",
            added_at="soon",
        ),
        "cut,short",
    )
    assert_rows_equal(
        run("export_field_quality", export_lines=lines).drop("file_name"),
        [
            ("release_date", 3, 0, 1, 2),
            ("disk_number", 3, 2, 0, 0),
            ("track_number", 3, 3, 0, 0),
            ("duration_min", 3, 1, 0, 2),
            ("explicit", 3, 0, 2, 0),
            ("popularity", 3, 0, 1, 2),
            ("added_at", 3, 2, 1, 0),
        ],
    )


def test_export_headers(run):
    swapped_header = csv_line(**HEADERS | {"track_uri": "Label", "label": "Track URI"})
    lines = [
        *make_export_rows(
            csv_line(**HEADERS),
            csv_line(track_name="Label"),
            csv_line(True, **HEADERS),
            name="good",
        ),
        *make_export_rows(
            csv_line(**HEADERS),
            swapped_header,
            csv_line(**HEADERS) + ",Tempo",
            name="mixed",
        ),
        *make_export_rows(csv_line(track_uri="a"), name="bare"),
    ]
    expected = [
        ("good", 2, 0, None, None),
        ("mixed", 3, 2, 2, swapped_header),
        ("bare", 0, 0, None, None),
    ]
    assert_rows_equal(run("export_headers", export_lines=lines), expected)


def test_page_schema_drift(run):
    pages = [
        page(1, 0, [{"track": {"uri": "a"}}, {"track": None}]),
        page(2, 2, [{"track": {"uri": None, "URI": {"nested": 1}}}, {"track": {}}]),
        page(3, 3, '{"items": [{"track": {"lost": 1}}]'),
    ]
    expected = [
        ("uri", True, 2, 1, 1, timestamp_at(0), timestamp_at(2)),
        ("URI", False, 1, 0, 2, timestamp_at(2), timestamp_at(2)),
    ]
    assert_rows_equal(run("page_schema_drift", playlist_pages=pages), expected)


def test_artist_list_mismatches(run):
    columns = "track_uri artist_names artist_uri"
    rows = table(
        columns,
        *[("1", "A, B", "x")] * 2,
        (None, "A, B", "x"),
        ("2", "", "x,"),
        ("3", "", "x"),
        ("4", "A,B", None),
    )
    assert_rows_equal(
        run("artist_list_mismatches", historic_tracks=rows),
        [("A, B", "x", 2, 1, 3, 1), ("", "x,", 1, 2, 1, 1)],
    )


def test_feed_reconciliation(run):
    columns = "track_uri track_name label popularity"
    live = table(
        columns,
        ("1", "T", "", 40),
        ("2", None, "L", None),
        ("3", "T", "L", 1),
        (None, "T", "L", 1),
    )
    historic = table(
        columns,
        ("1", "t", "L", 950),
        ("1", "T", None, 3),
        ("2", "T", "L", 5),
        ("4", None, None, None),
    )
    assert_rows_equal(
        run("feed_reconciliation", live_tracks=live, historic_tracks=historic),
        [
            ("1", "both", 1, 2, 40, 950, -910, True, False),
            ("2", "both", 1, 1, None, 5, None, None, True),
            ("3", "live_only", 1, 0, 1, None, None, None, None),
            ("4", "historic_only", 0, 1, None, None, None, None, None),
        ],
    )


def test_lookups_become_stale_at_30_days(run):
    artists = [{"id": artist_id} for artist_id in ("due", "almost", "renewed", "never")]
    pages = [
        page(1, -5, [item("a", artists=artists[:1])]),
        page(2, 0, [item("b", artists=artists, album={"id": "due"})]),
    ]
    artist_lookups = make_lookups(
        "artist_id fetched_at",
        ("due", timestamp_at(-720)),
        ("almost", timestamp_at(SECOND_IN_HOURS - 720)),
        ("renewed", timestamp_at(-999)),
        ("renewed", timestamp_at(1)),
    )
    result_df = run(
        "stale_lookups",
        playlist_pages=pages,
        artist_details=artist_lookups,
        album_details=make_lookups("album_id fetched_at", ("due", timestamp_at(-767))),
    )
    assert_rows_equal(
        result_df,
        [
            ("artist", "due", 2, timestamp_at(0), timestamp_at(-720), 30),
            ("album", "due", 1, timestamp_at(0), timestamp_at(-767), 31),
        ],
    )


def test_album_tracklist_gaps(run):
    rows = table(
        "album_uri disk_number track_number track_uri",
        *[("x", 1, 1, "a"), ("x", 1, 1, "a"), ("x", 1, 2, "b")],
        *[("x", 2, 1, "c"), ("x", 2, 4, "d"), ("x", 2, 3, None)],
        *[("y", 1, 1, "e"), ("y", 1, 1, "f"), ("y", 0, 9, "g"), (None, 1, 9, "h")],
    )
    assert_rows_equal(
        run("album_tracklist_gaps", historic_tracks=rows),
        [("x", 2, 4, 2, 0), ("y", 1, 1, 0, 1)],
    )


def test_column_profile(run):
    profile_df = run(
        "column_profile",
        historic_tracks=[
            {"label": label} for label in ("b", "b", "B", "B", "   ", "", None)
        ],
    )
    assert_rows_equal(
        profile_df.filter("column_name IN ('label', 'isrc')"),
        [
            ("historic", "label", 7, 1, 2, 4, 3, "B", 2),
            ("historic", "isrc", 7, 7, 0, 0, None, None, 0),
        ],
    )


def test_feed_drift_uses_distinct_buckets_for_long_tracks_and_large_lineups(run):
    columns = "duration_min artist_names"
    drift_df = run(
        "feed_drift",
        live_tracks=table(columns, (11.9, "," * 5)),
        historic_tracks=table(columns, (12.0, "," * 6)),
    )
    bucket_psi = (0.75 - 0.25) * math.log(3)
    buckets = [
        ("duration_min", 11, 1, 0),
        ("duration_min", 12, 0, 1),
        ("lineup_size", 6, 1, 0),
        ("lineup_size", 7, 0, 1),
    ]
    unchanged = [
        (measure, None, 1, 1, 0.0, 0.0)
        for measure in ("popularity", "release_decade", "explicit")
    ]
    assert_rows_equal(
        drift_df,
        [(*bucket, bucket_psi, 2 * bucket_psi) for bucket in buckets] + unchanged,
    )


def test_track_master_resolves_each_field_independently(run):
    columns = "track_uri added_at track_name label isrc popularity"
    live = table(columns, ("1", None, "undated live", "", None, None))
    historic = table(
        columns,
        ("1", day(2), "newer historic", "b", None, None),
        ("1", day(2), None, "B", "", None),
        ("1", day(1), None, "A", "dated", None),
        ("1", None, None, "A", "alpha", None),
    )
    master_df = run("track_master", live_tracks=live, historic_tracks=historic)
    fields = [
        "track_name",
        "label",
        "isrc",
        "popularity",
        "first_added_at",
        "row_count",
    ]
    assert_rows_equal(
        master_df.select(fields), [("undated live", "B", "dated", None, day(1), 5)]
    )


def test_track_artist_bridge(run):
    rows = table(
        "track_uri artist_uri",
        ("1", ", other, music:artist:x"),
        ("1", ",music:artist:x "),
        ("2", None),
        (None, "z"),
    )
    artist_lookups = make_lookups(
        "artist_id fetched_at artist_name",
        ("x", timestamp_at(1), "First"),
        ("x", timestamp_at(1), "Tie"),
        ("x", timestamp_at(2), None),
        ("x", timestamp_at(0), "Late"),
    )
    expected = [("1", "other", 2, None), ("1", "music:artist:x", 2, "Tie")]
    assert_rows_equal(
        run("track_artist_bridge", historic_tracks=rows, artist_details=artist_lookups),
        expected,
    )


def test_playlist_changes_skip_incomplete_polls(run):
    pages = [
        *make_poll_pages(1, 0, [item("a"), item("b")]),
        page(3, 1, [item("unfinished")]),
        *make_poll_pages(4, 3, [item("superseded")]),
        page(6, 3, [item("c"), item("b"), item("b"), item(None)]),
        page(7, 4, []),
        *make_poll_pages(8, 4, [item("first poll")], playlist="q"),
    ]
    assert_rows_equal(
        run("playlist_changes", playlist_pages=pages),
        [
            ("p", timestamp_at(3), "a", "removed", timestamp_at(0)),
            ("p", timestamp_at(3), "c", "added", timestamp_at(0)),
            ("p", timestamp_at(4), "b", "removed", timestamp_at(3)),
            ("p", timestamp_at(4), "c", "removed", timestamp_at(3)),
        ],
    )


def test_label_presence_uses_only_lookups_fetched_before_hour_end(run):
    items = [
        item("a", album={"id": "x"}),
        item("b", album={"id": "y"}),
        item("c"),
        item(None, album={"id": "x"}),
    ]
    pages = [page(1, 0, items), page(2, 0, items[:1], playlist="q"), page(3, 1, items)]
    album_lookups = make_lookups(
        "album_id fetched_at label",
        *[
            ("x", timestamp_at(1 - SECOND_IN_HOURS), "Lost tie"),
            ("x", timestamp_at(1 - SECOND_IN_HOURS), "Early"),
            ("x", timestamp_at(1), ""),
        ],
        *[("y", timestamp_at(1.5), None), ("y", timestamp_at(-9), "Early")],
    )
    assert_rows_equal(
        run("label_presence_as_of", playlist_pages=pages, album_details=album_lookups),
        [
            (timestamp_at(0), "Early", 2, 2),
            (timestamp_at(0), None, 1, 1),
            (timestamp_at(1), "", 1, 1),
            (timestamp_at(1), None, 2, 1),
        ],
    )


def test_album_label_transfers_ignore_spelling_variants_and_nulls(run):
    label_history = ["Acme", "ACME, Inc.", None, "Bolt", "Acme", "Bolt"]
    rows = [
        ("x", timestamp_at(hour), label) for hour, label in enumerate(label_history)
    ]
    rows += [
        ("y", timestamp_at(0), "Acme"),
        ("y", timestamp_at(9), "Lost tie"),
        ("y", timestamp_at(9), "Bolt"),
    ]
    result_df = run(
        "album_label_transfers",
        album_details=make_lookups("album_id fetched_at label", *rows),
    )
    assert_rows_equal(
        result_df,
        [
            ("acme", "bolt", 2, timestamp_at(3), timestamp_at(9)),
            ("bolt", "acme", 1, timestamp_at(4), timestamp_at(4)),
        ],
    )


def test_rankings_keep_top_20_and_break_ties_by_ascending_key(run):
    columns = "track_uri track_name artist_names artist_genres popularity release_date"
    tied_rows = [
        (f"t{n:02}", None, f"a{n:02}", "pop", 50, year(1990 + n % 10))
        for n in range(21)
    ]
    rows = table(
        columns,
        *tied_rows,
        ("z", "b", "a20", "pop,", 100, year(2000)),
        ("z", "B", None, "rock", 101, year(1999)),
        ("unrated", "x", "a20", "rock", -1, year(2000)),
    )
    expected_tracks = [("pop", n + 2, f"t{n:02}", None, 50) for n in range(19)] + [
        (genre, 1, "z", "B", 100) for genre in ("pop", "rock")
    ]
    assert_rows_equal(
        run("top_tracks_per_genre", historic_tracks=rows), expected_tracks
    )
    expected_artists = [("pop", 1990, n + 2, f"a{n:02}", 1) for n in range(19)]
    expected_artists += [
        ("pop", 1990, 1, "a20", 2),
        ("rock", 1990, 1, "a20", 1),
        ("rock", 2000, 1, "a20", 1),
    ]
    assert_rows_equal(
        run("top_artists_per_genre_decade", historic_tracks=rows), expected_artists
    )


def test_genre_shares_and_cooccurrence(run):
    rows = table(
        "track_uri artist_genres release_date",
        *[
            ("1", "pop", year(2000)),
            ("1", "rock, pop", year(2005)),
            ("2", "pop", year(2000)),
            ("3", "", year(2002)),
        ],
        *[
            ("4", "jazz, rock", year(2001)),
            ("5", "pop", year(2003)),
            ("6", "pop", None),
        ],
    )
    assert_rows_equal(
        run("genre_share_trend", historic_tracks=rows),
        [
            ("pop", 2000, 2, 1.0, None, 2),
            ("rock", 2000, 1, 0.5, None, 1),
            ("jazz", 2001, 1, 1.0, 0.0, 1),
            ("rock", 2001, 1, 1.0, 0.5, 2),
            ("pop", 2003, 1, 1.0, None, 3),
        ],
    )
    assert_rows_equal(
        run("genre_cooccurrence", historic_tracks=rows),
        [("pop", "rock", 1, 1 / 5, 5 / 8), ("jazz", "rock", 1, 1 / 2, 5 / 2)],
    )


def test_label_concentration(run):
    labels = [
        ("1", "b"),
        ("1", "b"),
        ("1", "a"),
        ("2", "c"),
        ("2", "a"),
        ("3", "a"),
        ("4", "b"),
        ("5", "c"),
        ("6", ""),
    ]
    rows = [
        {"track_uri": uri, "label": label, "artist_genres": "pop"}
        for uri, label in labels
    ]
    assert_rows_equal(
        run("label_concentration", historic_tracks=rows),
        [("pop", 5, 3, "a", 0.4, 0.36)],
    )


def test_popularity_percentiles_assign_same_rank_to_ties(run):
    rated_rows = [
        (uri, popularity, year(2000))
        for uri, popularity in zip("abcde", (90, 50, 50, 0, 500))
    ]
    rows = table(
        "track_uri popularity release_date",
        *rated_rows,
        ("d", None, year(2001)),
        ("f", 7, None),
    )
    assert_rows_equal(
        run("popularity_percentiles", historic_tracks=rows),
        [
            ("a", 2000, 90, 1, 1.0),
            ("b", 2000, 50, 2, 0.75),
            ("c", 2000, 50, 2, 0.75),
            ("d", 2000, 0, 4, 0.25),
        ],
    )


def test_age_quantiles_are_not_interpolated(run):
    additions = [
        (day(days + 0.99), date(2020, 1, 2))
        for days in (0, 1, 2, 2, 4, 10, 11, 12, 20, 30)
    ]
    rows = table(
        "added_at release_date",
        *additions,
        (day(31), date(2020, 2, 1)),
        (day(31), None),
        (None, year(2000)),
    )
    assert_rows_equal(
        run("age_at_addition", historic_tracks=rows),
        [(date(2020, 1, 1), 10, 1, 8.2, 3, 19), (date(2020, 2, 1), 1, 0, 0.0, 0, 0)],
    )


def test_addition_windows_are_28_calendar_days(run):
    rows = [
        {"track_uri": "a", "added_at": day(days)}
        for days in (0, 0, 0.5, 27, 28, 55, 56)
    ]
    counts_by_day = {
        0: (2, 2, 0),
        27: (1, 3, 0),
        28: (1, 2, 2),
        55: (1, 2, 3),
        56: (1, 2, 2),
    }
    assert_rows_equal(
        run("track_addition_trend", historic_tracks=rows),
        [("a", day(days).date(), *counts) for days, counts in counts_by_day.items()],
    )


def test_popularity_movers_require_observation_exactly_one_hour_earlier(run):
    pages = [
        page(1, 0, [item(uri, 50) for uri in "abcde"]),
        page(
            2,
            1,
            [
                item("b", 55),
                item("a", 55),
                item("a", 1),
                item("c", 40),
                item("d", 50),
                item("e"),
            ],
        ),
        page(3, 2, [item("e", 99)]),
    ]
    expected = [
        (timestamp_at(1), "up", 1, "a", 50, 55),
        (timestamp_at(1), "up", 2, "b", 50, 55),
        (timestamp_at(1), "down", 1, "c", 50, 40),
    ]
    assert_rows_equal(run("popularity_movers", playlist_pages=pages), expected)


def test_artist_careers_and_collab_popularity_lift(run):
    rows = table(
        "track_uri artist_names popularity release_date",
        *[
            ("1", "Ann", 50, year(1990)),
            ("2", "Ann, ", 30, year(1992)),
            ("3", "Ann", 60, year(2010)),
        ],
        *[
            ("3", "Bo", 20, year(1999)),
            ("4", "Bo", 0, None),
            ("5", "Cy, Bo", 510, None),
        ],
    )
    assert_rows_equal(
        run("artist_careers", historic_tracks=rows),
        [
            ("Ann", 3, 1, 1, 3, 1990, 1999, 7),
            ("Bo", 3, 2, 2, 1, 1999, 1999, None),
            ("Cy", 1, 1, 1, 0, None, None, None),
        ],
    )
    assert_rows_equal(
        run("collab_popularity_lift", historic_tracks=rows),
        [("Ann", 2, 1, 40.0, 60.0, 1.5), ("Bo", 1, 1, 0.0, 60.0, None)],
    )


def test_label_moves_are_attributed_to_lead_artist(run):
    releases = [
        (2000, "b"),
        (2000, "b"),
        (2000, "a"),
        (2001, "b"),
        (2002, "c"),
        (2002, "a"),
        (2003, ""),
        (2004, "b"),
    ]
    rows = [
        {
            "artist_names": " Ann , Bo",
            "release_date": year(release_year),
            "label": label,
        }
        for release_year, label in releases
    ]
    rows.append({"artist_names": ", Ann", "release_date": year(2005), "label": "z"})
    expected = [
        ("Ann", year(2002), "b", "a", year(2001)),
        ("Ann", year(2004), "a", "b", year(2002)),
    ]
    assert_rows_equal(run("artist_label_moves", historic_tracks=rows), expected)


def test_album_summary(run):
    rows = table(
        "album_uri track_uri duration_min popularity explicit release_date",
        *[
            ("x", "b", 3.0, 40, False, year(2001)),
            ("x", "b", math.inf, 400, True, year(2000)),
        ],
        *[
            ("x", "c", 2.5, 40, None, None),
            ("x", "a", math.nan, None, None, None),
            ("x", None, 9.0, 99, True, year(1950)),
        ],
        ("y", "d", None, None, None, None),
    )
    assert_rows_equal(
        run("album_summary", historic_tracks=rows),
        [("x", year(2000), 3, 1, 5.5, 40.0, "b"), ("y", None, 1, 0, None, None, "d")],
    )


def test_copyright_holders(run):
    def make_copyrights(*rows: tuple) -> list[dict]:
        return table("type text", *rows)

    album_lookups = make_lookups(
        "album_id fetched_at copyrights",
        (
            "x",
            timestamp_at(1),
            make_copyrights(
                ("C", " ©  2001 Acme "),
                ("C", "(C)1999 Acme"),
                (None, "2001"),
                ("P", "℗ "),
                ("P", None),
            ),
        ),
        ("x", timestamp_at(0), make_copyrights(("C", "Outdated"))),
        ("y", timestamp_at(0), [*make_copyrights(("C", "Acme")), None]),
    )
    assert_rows_equal(
        run("copyright_holders", album_details=album_lookups),
        [("C", "Acme", 2, 1999, 2001), ("", "2001", 1, None, None)],
    )


def test_curator_profiles_and_retention(run):
    rows = table(
        "added_by track_uri artist_genres added_at",
        *[
            ("ann", "1", "rock", day(0)),
            ("bo", "1", "pop", day(0)),
            ("ann", "2", None, day(60)),
            (None, "2", "", day(1)),
        ],
        *[
            ("cy", "3", None, None),
            ("di", "2", None, day(31)),
            ("di", "2", None, day(59.9)),
        ],
    )
    assert_rows_equal(
        run("curator_profiles", historic_tracks=rows),
        [
            ("ann", 2, "pop", 1, 1, day(60)),
            ("bo", 1, "pop", 1, 1, day(0)),
            ("cy", 1, None, 0, 0, None),
            ("di", 1, None, 0, 0, day(59.9)),
        ],
    )
    assert_rows_equal(
        run("curator_retention", historic_tracks=rows),
        [
            (date(2020, 1, 1), 0, 2, 2, 1.0),
            (date(2020, 1, 1), 2, 1, 2, 0.5),
            (date(2020, 2, 1), 0, 1, 1, 1.0),
        ],
    )


def test_playlist_profiles(run):
    duplicate_item = item(
        "a", 10, duration_ms=90_000, explicit=True, artists=[{"id": "x"}, {"id": "y"}]
    )
    pages = [
        *make_poll_pages(1, 0, [item("old")]),
        *make_poll_pages(
            3, 1, [duplicate_item, duplicate_item, item("b", 40), {"track": None}]
        ),
        page(5, 1, [], playlist="q"),
    ]
    artist_lookups = make_artist_lookups({"x": ["rock", "pop"], "y": ["jazz"]})
    assert_rows_equal(
        run("playlist_profiles", playlist_pages=pages, artist_details=artist_lookups),
        [("p", timestamp_at(1), 3, 2, 3.0, 20.0, 2, "pop", 2)],
    )


def test_streaming_new_entries_track_state_and_hourly_genres(run):
    dated_item = item("a", 70, artists=[{"id": "x"}]) | {
        "added_at": "2020-01-01T01:00:00+01:00",
        "added_by": {"id": "ann"},
    }
    pages = [
        page(1, 3, [item("a") | {"added_at": "invalid"}, item(None, 5)]),
        page(2, 2, [item("a", 20), item("a", 30)], playlist="q"),
        page(3, 0.5, [dated_item, dated_item]),
        page(
            4,
            0,
            [
                item("a", 70, artists=[{"id": "y"}]),
                item("b", artists=[{"id": "x"}, {"id": "z"}]),
            ],
        ),
    ]
    tables = {
        "playlist_pages": pages,
        "artist_details": make_artist_lookups(
            {"x": ["pop"], "y": ["pop", "Pop"], "z": ["folk"]}
        ),
    }
    assert_rows_equal(
        run("stream_new_entries", **tables),
        [
            ("p", "a", None, None),
            ("q", "a", None, None),
            ("p", "a", "ann", day(0)),
            ("p", "b", None, None),
        ],
    )
    assert_rows_equal(
        run("stream_track_state", **tables),
        [
            ("a", timestamp_at(0), timestamp_at(3), 2, 30, 70, timestamp_at(0)),
            ("b", timestamp_at(0), timestamp_at(0), 1, None, None, None),
        ],
    )
    assert_rows_equal(
        run("stream_hourly_genres", **tables),
        [
            (timestamp_at(0), "pop", 2, 70.0),
            (timestamp_at(0), "Pop", 1, 70.0),
            (timestamp_at(0), "folk", 1, None),
        ],
    )


def test_label_spellings(run):
    labels = [
        "Acme, Inc.",
        "acme",
        "ACME",
        "Inc",
        "Café LLC Ltd",
        "café-llc ltd",
        "café-llc ltd",
        "?",
        None,
    ]
    assert_rows_equal(
        run("label_spellings", historic_tracks=[{"label": label} for label in labels]),
        [
            *[(label, "acme", "ACME", 1) for label in labels[:3]],
            ("Inc", "inc", "Inc", 1),
            ("Café LLC Ltd", "café llc", "café-llc ltd", 1),
            ("café-llc ltd", "café llc", "café-llc ltd", 2),
            ("?", "", "?", 1),
        ],
    )
