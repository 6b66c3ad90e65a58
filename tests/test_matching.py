"""Tests for matching recordings, artist names, genre lists and playlists. All names are fictional."""

import re
from random import Random

import pytest

from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.samples import (
    START_TIME,
    make_artist_lookups,
    item,
    listed,
    page,
    read_tracks,
    write_inputs,
)
from trackmart.analytics.jobs import top_artists_by_recordings
from trackmart.matching import jobs
from trackmart.matching.genre_profiles import find_similar_artists
from trackmart.sources.inputs import read_input


@pytest.mark.parametrize("source", ["awkward_data", "medium_data"])
def test_recording_clusters(spark, request, source):
    data_dir = request.getfixturevalue(source)
    rows = [row for row in read_tracks(data_dir) if row["track_uri"] is not None]
    adjacency = {row["track_uri"]: set() for row in rows}
    first_uri_by_key = {}
    for row in rows:
        isrc = re.sub("[- ]", "", row["isrc"] or "").upper()
        signature = (
            (row["track_name"] or "").lower().strip(" "),
            (row["artist_uri"] or "").split(",")[0].strip(" "),
        )
        for match_key in [isrc] * bool(re.fullmatch("[A-Z0-9]{12}", isrc)) + [
            signature
        ] * all(signature):
            matched_uri = first_uri_by_key.setdefault(match_key, row["track_uri"])
            adjacency[matched_uri].add(row["track_uri"])
            adjacency[row["track_uri"]].add(matched_uri)
    assert_rows_equal(
        jobs.recording_clusters(spark, data_dir), brute_force.components(adjacency)
    )


def test_top_artists_by_recordings_deduplicates_reissues(spark, tmp_path):
    titles = {"a": ["Rain", "RAIN", "rain "], "b": ["Rain", "Sun"]}
    tracks = [
        {
            "track_uri": key + title,
            "track_name": title,
            "artist_uri": f"music:artist:{key}",
            "artist_names": "Kim",
        }
        for key in titles
        for title in titles[key]
    ]
    lookups = [
        {
            "lookup_id": 1,
            "artist_id": "a",
            "fetched_at": START_TIME,
            "artist_name": "Kim",
        }
    ]
    data_dir = write_inputs(
        tmp_path,
        historic_tracks=[*tracks, *tracks, {"artist_uri": "c"}],
        artist_details=lookups,
    )
    expected = [("music:artist:b", None, 2, 2), ("music:artist:a", "Kim", 1, 3)]
    assert top_artists_by_recordings(spark, data_dir).collect() == expected


@pytest.mark.parametrize("long_list", [0, 3, 8])
def test_similar_artists_are_independent_of_long_list_threshold(
    spark, tmp_path, long_list
):
    rng = Random(0)
    genre_lists = [rng.choices("aaaabbcdefgh", k=rng.randint(0, 7)) for _ in range(150)]
    all_genres = "abcdefghijklmnopqrstuvwxyz0123456789ABCDEFGHIJKLMN"
    genre_lists += [rng.sample(all_genres, size) for size in (12, 20, 40, 45, 50)]
    lookups = make_artist_lookups(
        {str(i): genres for i, genres in enumerate(genre_lists + genre_lists[-2:])}
    )
    data_dir = write_inputs(tmp_path, artist_details=lookups)
    assert_matches_sql(
        find_similar_artists(read_input(spark, data_dir, "artist_details"), long_list),
        "similar_artists",
        data_dir,
    )


def test_similar_playlists_pairs_all_duplicate_playlists(spark, tmp_path):
    playlists = ["abcdef"] * 4 + ["abcdxy"] * 3 + ["abcd"] * 2 + ["auvwxyz"]
    pages = [
        page(i, 0, [item(uri) for uri in uris], playlist=str(i))
        for i, uris in enumerate(playlists)
    ]
    data_dir = write_inputs(tmp_path, playlist_pages=pages)
    pairs_df = jobs.similar_playlists(spark, data_dir)
    assert pairs_df.count() == 21
    assert_matches_sql(pairs_df, "similar_playlists", data_dir)


def test_artist_names_are_resolved(spark, tmp_path):
    def make_track(track_uri: str, artist_names: str, artist_ids: str | None) -> dict:
        artist_uris = artist_ids and ", ".join(
            f"music:artist:{artist_id}" for artist_id in artist_ids
        )
        return {
            "track_uri": track_uri,
            "artist_names": artist_names,
            "artist_uri": artist_uris,
        }

    names_by_id = {
        "w": "Wind, Sand & Salt",
        "z": "ZOË",
        "1": "Kim",
        "2": "Kim",
        "n": "New Name",
        "u": "Uma",
    }
    tracks = [
        make_track("a", "Wind, Sand & Salt, Zoë", "wz"),
        make_track("b", "Zoë, Kim", "z1"),
        make_track("b", "Zoë, Kim", None),
        make_track("c", "Zoë", "z"),
        make_track("d", "Kim, zoë", "2z"),
        make_track("e", "Old Name", "n"),
        make_track("f", "Lee, Jr.", "j"),
        make_track("g", "Uma, Kim, Nobody", None),
    ]
    lookups = [
        {
            "lookup_id": lookup_id,
            "artist_id": artist_id,
            "fetched_at": START_TIME,
            "artist_name": name,
        }
        for lookup_id, (artist_id, name) in enumerate(names_by_id.items())
    ]
    resolved_df = jobs.artist_name_resolution(
        spark, write_inputs(tmp_path, live_tracks=tracks, artist_details=lookups)
    )
    columns = [
        "artist_name",
        "right(artist_uri, 1)",
        "resolved_name",
        "resolution",
        "occurrences",
        "is_ambiguous",
    ]
    expected = [
        ("Wind", "w", "Wind, Sand & Salt", "comma_split", 1, False),
        ("Sand & Salt", "w", "Wind, Sand & Salt", "comma_split", 1, False),
        ("Zoë", "z", "Zoë", "exact", 4, False),
        ("zoë", "z", "Zoë", "variant_spelling", 1, False),
        ("Kim", "1", "Kim", "exact", 2, True),
        ("Kim", "2", "Kim", "exact", 1, True),
        ("Kim", None, None, "unresolved", 1, True),
        ("Old Name", "n", "New Name", "other_name", 1, False),
        ("Lee", "j", "Lee, Jr.", "comma_split", 1, False),
        ("Jr.", "j", "Lee, Jr.", "comma_split", 1, False),
        ("Uma", "u", "Uma", "exact", 1, False),
        ("Nobody", None, None, "unresolved", 1, False),
    ]
    assert_rows_equal(resolved_df.selectExpr(*columns), expected)


@pytest.mark.parametrize("source", ["awkward_data", "medium_data"])
def test_name_resolution_accounts_for_every_mention(spark, request, source):
    data_dir = request.getfixturevalue(source)
    actual = rows_of(
        jobs.artist_name_resolution(spark, data_dir),
        "artist_name",
        "artist_uri",
        "occurrences",
    )
    mentions = [
        name for row in read_tracks(data_dir) for name in listed(row["artist_names"])
    ]
    assert sorted(
        name for name, _, occurrences in actual for _ in range(occurrences)
    ) == sorted(mentions)
    assert len({(name, uri) for name, uri, _ in actual}) == len(actual)
