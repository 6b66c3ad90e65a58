"""Tests for sessionization, genre families, header validation and track matching against hand-computed or brute-force results."""

import random
from datetime import timedelta
from fractions import Fraction

import pytest

from tests.compare import assert_rows_equal
from tests.samples import timestamp_at, make_export_rows, create_input_df, item, page
from trackmart.analytics import families, sessions
from trackmart.feeds.exports import HEADERS
from trackmart.matching import related_tracks
from trackmart.matching.track_uris import recover_uris
from trackmart.operators.pairs import tiled_join
from trackmart.quality.headers import validate_headers


def test_session_ends_when_gap_exceeds_30_minutes(spark):
    after_timeout = timestamp_at(1) + timedelta(microseconds=1)
    additions = [
        *[("c", "a", timestamp_at(0))] * 2,
        ("c", "b", timestamp_at(0)),
        ("c", "a", timestamp_at(0.5)),
        ("c", None, timestamp_at(0.75)),
        ("c", "a", after_timeout),
        ("", "", timestamp_at(0)),
        (None, "a", timestamp_at(0)),
    ]
    tracks_df = create_input_df(
        spark,
        "historic_tracks",
        [dict(zip(("added_by", "track_uri", "added_at"), row)) for row in additions],
    )
    assert_rows_equal(
        sessions.sessionize_additions(tracks_df),
        [
            ("c", 1, timestamp_at(0), timestamp_at(0.5), 3, 2, 2),
            ("c", 2, after_timeout, after_timeout, 1, 1, 1),
            ("", 1, timestamp_at(0), timestamp_at(0), 1, 1, 1),
        ],
    )


def test_genre_family_is_shortest_suffix_and_counts_distinct_tracks(spark):
    rows = [
        ("a", "Hip Hop, ferry hip hop", 10),
        ("a", "old ferry hip hop", 900),
        ("b", "ferry hip hop", 30),
        ("c", "ship hop, É, é", None),
        (None, "hop", 1),
    ]
    tracks = [
        dict(zip(("track_uri", "artist_genres", "popularity"), row)) for row in rows
    ]
    assert_rows_equal(
        families.rollup_genre_families(
            create_input_df(spark, "historic_tracks", tracks)
        ),
        [
            ("hip hop", "hip hop", 1, 3, 2, 20.0),
            ("ferry hip hop", "hip hop", 2, 3, 2, 20.0),
            ("old ferry hip hop", "hip hop", 1, 3, 2, 20.0),
            *[(genre, genre, 1, 1, 1, None) for genre in ("ship hop", "É", "é")],
        ],
    )


@pytest.mark.parametrize("block_lines", [7, 1000])
def test_each_line_belongs_to_one_header_section(spark, block_lines):
    headers = list(HEADERS.values())
    lines = [
        ",".join(headers[:8] * 2),
        ",".join(f'" {name.upper()} "' for name in headers),
        *[""] * 5,
        '"' + ",".join(headers),
        ",".join([headers[1], headers[0], *headers[2:]]),
        ",".join([*headers, "Label", ""]),
        ",".join([*headers[:8], "", headers[8]]),
        "a,b",
    ]
    rows_with_gaps = [
        row | {"line_no": row["line_no"] * 3} for row in make_export_rows(*lines)
    ]
    assert_rows_equal(
        validate_headers(
            create_input_df(
                spark,
                "export_lines",
                rows_with_gaps + make_export_rows("", "x", name="b.csv"),
            ),
            block_lines,
        ),
        [
            ("a.csv", 3, "no_header", None, None, None, 1),
            ("a.csv", 6, "ok", "", "", 18, 7),
            ("a.csv", 27, "misplaced_columns", "", "Track URI, Track Name", 18, 1),
            ("a.csv", 30, "extra_columns", "", "", 20, 1),
            (
                "a.csv",
                33,
                "missing_columns",
                ", ".join(headers[9:]),
                "Track Number",
                10,
                2,
            ),
            ("b.csv", 1, "no_header", None, None, None, 2),
        ],
    )


def test_uri_recovery_uses_first_rule_with_unique_match(spark):
    album_position = {"album_uri": "x", "disk_number": 1, "track_number": 11}
    shared_isrc = {"isrc": "AB1234567890"}
    rows = [
        *[{"track_uri": "music:track:1", **album_position, **shared_isrc}] * 2,
        {
            "track_uri": "music:track:2",
            "track_name": "Café",
            "album_name": "B",
            "artist_names": "C, D",
            **shared_isrc,
        },
        {
            "track_uri": "music:track:3",
            "isrc": "ZZ1234567890",
            **album_position,
            "album_uri": "",
        },
        {"added_by": "place", **album_position, "isrc": "ZZ1234567890"},
        {"added_by": "code", "track_uri": "music:local:1", "isrc": "zz-123 4567890"},
        {
            "added_by": "title",
            "track_name": " CAFé",
            "album_name": "b ",
            "artist_names": "c",
            **shared_isrc,
        },
        {
            "added_by": "accent",
            "track_name": "CAFÉ",
            "album_name": "B",
            "artist_names": "C",
            **shared_isrc,
        },
        {
            "added_by": "other place",
            "album_uri": "x",
            "disk_number": 11,
            "track_number": 1,
        },
        {"added_by": "empty", **album_position, "album_uri": ""},
        {"added_by": "episode", "track_uri": "music:episode:1", **album_position},
    ]
    recovered_df = recover_uris(
        create_input_df(spark, "historic_tracks", rows).selectExpr(
            "*", "'historic' AS origin"
        )
    )
    assert_rows_equal(
        recovered_df.select("added_by", "match_rule", "matched_uri"),
        [
            ("place", "album_place", "music:track:1"),
            ("code", "isrc", "music:track:3"),
            ("title", "title", "music:track:2"),
            ("accent", "ambiguous", None),
            ("other place", "none", None),
            ("empty", "none", None),
        ],
    )


def create_pages_df(spark, playlists: list[list[str]]):
    pages = [
        page(i, 0, list(map(item, uris)), playlist=str(i))
        for i, uris in enumerate(playlists)
    ]
    return create_input_df(spark, "playlist_pages", pages)


def related_by_brute_force(playlists: list[list[str]], top_k: int):
    playlist_ids_by_uri = {
        uri: {i for i, uris in enumerate(playlists) if uri in uris}
        for uri in set().union(*playlists)
    }
    for uri, ids in playlist_ids_by_uri.items():
        candidates = sorted(
            (
                -Fraction(len(ids & other_ids), len(ids | other_ids)),
                -len(ids & other_ids),
                other_uri,
            )
            for other_uri, other_ids in playlist_ids_by_uri.items()
            if other_uri != uri and len(ids & other_ids) >= 2
        )
        for rank, (neg_jaccard, neg_overlap, other_uri) in enumerate(
            candidates[:top_k], 1
        ):
            yield uri, rank, other_uri, -neg_overlap, float(-neg_jaccard)


def test_related_tracks_match_brute_force(spark):
    rng = random.Random(1)
    uris = [f"t{i}" for i in range(300)]
    playlists = [
        rng.sample(uris, size)
        for size in (250, 200, 150, 150, 100, 80, 60, 40, 10, 5, 2, 1)
    ]
    playlists += [[f"twin{i}" for i in range(9)] + uris[:3]] * 2
    assert_rows_equal(
        related_tracks.find_related_tracks(create_pages_df(spark, playlists), 5),
        related_by_brute_force(playlists, 5),
    )


def test_longest_playlist_avoids_pairwise_expansion(spark, monkeypatch):
    uris = [f"t{i}" for i in range(400)]
    pair_counts = []
    playlists = [uris, *[uris[start : start + 2] for start in range(399)]]

    def tiled_join_spy(*args):
        pairs_df = tiled_join(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(related_tracks, "tiled_join", tiled_join_spy)
    assert_rows_equal(
        related_tracks.find_related_tracks(create_pages_df(spark, playlists)),
        related_by_brute_force(playlists, 20),
    )
    assert pair_counts == [4 * 399]
