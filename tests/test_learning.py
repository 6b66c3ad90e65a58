"""Tests for ML model quality on held-out data, absence of data leakage, and reproducibility."""

from collections import Counter, defaultdict
from itertools import combinations, islice
from random import Random

import numpy as np
import pytest

from tests.compare import assert_rows_equal, rows_of
from tests.samples import (
    make_artist_lookups,
    timestamp_at,
    create_input_df,
    latest_genres,
    listed,
    read_rows,
    read_tracks,
    write_inputs,
)
from trackmart.learning import jobs
from trackmart.learning.embeddings import find_nearest_artists
from trackmart.learning.popularity import POPULARITY, TagModel
from trackmart.learning.recommendations import generate_candidates, split_interactions
from trackmart.sources.inputs import read_all_tracks
from trackmart.sources.scratch import materialize


def is_in_test_split(identifier: str | None) -> bool:
    return bool(identifier) and identifier[-1] in "0123456789"


def read_report(warehouse, job_name: str):
    return warehouse.table(f"{job_name}_report").read().first()


def test_regression_beats_mean_baseline(spark, medium_data, warehouse):
    labeled_pdf = (
        jobs.popularity_regression(spark, medium_data, warehouse.root)
        .toPandas()
        .dropna()
    )
    test_pdf = labeled_pdf[labeled_pdf.data_split == "test"]
    train_mean = labeled_pdf[labeled_pdf.data_split == "train"].popularity.mean()
    rmses = [
        np.sqrt(np.mean((test_pdf.popularity - prediction) ** 2))
        for prediction in (test_pdf.predicted_popularity, train_mean)
    ]
    assert rmses[0] < 0.75 * rmses[1]
    assert list(read_report(warehouse, "popularity_regression")) == pytest.approx(
        [len(test_pdf), *rmses]
    )


def test_classifier_has_high_auc_and_is_calibrated(spark, medium_data, warehouse):
    labeled_pdf = (
        jobs.popular_track_classifier(spark, medium_data, warehouse.root)
        .dropna()
        .toPandas()
    )
    test_pdf = labeled_pdf[labeled_pdf.data_split == "test"]
    margins = np.subtract.outer(
        test_pdf[test_pdf.is_popular].probability.values,
        test_pdf[~test_pdf.is_popular].probability.values,
    )
    roc_auc = np.mean(np.sign(margins) + 1) / 2
    assert roc_auc > 0.8
    assert test_pdf.probability.mean() == pytest.approx(
        test_pdf.is_popular.mean(), abs=0.05
    )
    assert read_report(warehouse, "popular_track_classifier").roc_area == pytest.approx(
        roc_auc
    )


@pytest.mark.parametrize(
    "job, highest",
    [(jobs.popularity_regression, 100), (jobs.popular_track_classifier, 1)],
)
def test_popularity_predictions_have_no_test_label_leakage(
    spark, awkward_data, tmp_path, job, highest
):
    rows = read_tracks(awkward_data)
    modified_rows = [
        row | {"popularity": 77} if is_in_test_split(row["track_uri"]) else row
        for row in reversed(rows)
    ]
    predictions = [
        {row[0]: row[-1] for row in rows_of(job(spark, data_dir))}
        for data_dir in (
            awkward_data,
            write_inputs(tmp_path, historic_tracks=modified_rows),
        )
    ]
    assert predictions[0] == predictions[1]
    assert predictions[0].keys() == {row["track_uri"] for row in rows} - {None}
    assert all(0 <= value <= highest for value in predictions[0].values())


@pytest.mark.parametrize(
    "job", [jobs.popularity_regression, jobs.popular_track_classifier]
)
@pytest.mark.parametrize("popularity", [None, 80])
def test_tracks_without_features_get_finite_predictions(
    spark, tmp_path, job, popularity
):
    data_dir = write_inputs(
        tmp_path,
        live_tracks=[{"track_uri": "a", "popularity": popularity}, {"track_uri": "1"}],
    )
    assert [np.isfinite(row[-1]) for row in rows_of(job(spark, data_dir))] == [
        True,
        True,
    ]


def test_genre_inference_beats_most_frequent_baseline(spark, large_data, warehouse):
    genres = latest_genres(read_rows(large_data, "artist_details"))
    baseline_genre = Counter(
        genre
        for artist_id in genres
        if not is_in_test_split(artist_id)
        for genre in genres[artist_id]
    ).most_common(1)[0][0]
    predictions = dict(
        rows_of(
            jobs.genre_inference(spark, large_data, warehouse.root),
            "artist_id",
            "predicted_genre",
        )
    )
    assert predictions.keys() == {
        artist_id
        for artist_id in genres
        if is_in_test_split(artist_id) or not genres[artist_id]
    }
    test_ids = [artist_id for artist_id in predictions if genres[artist_id]]
    hit_rates = np.mean(
        [
            (
                predictions[artist_id] in genres[artist_id],
                baseline_genre in genres[artist_id],
            )
            for artist_id in test_ids
        ],
        axis=0,
    )
    assert hit_rates[0] > 2.5 * hit_rates[1]
    assert list(read_report(warehouse, "genre_inference")) == pytest.approx(
        [len(test_ids), *hit_rates]
    )


def test_genre_inference_has_no_test_label_leakage(spark, awkward_data, tmp_path):
    lookups = [
        (
            row | {"genres": ["leak"]}
            if is_in_test_split(row["artist_id"]) and any(row["genres"] or [])
            else row
        )
        for row in read_rows(awkward_data, "artist_details")
    ]
    tracks = [row | {"artist_genres": "leak"} for row in read_tracks(awkward_data)]
    modified_dir = write_inputs(
        tmp_path, artist_details=lookups, historic_tracks=tracks
    )
    assert_rows_equal(
        jobs.genre_inference(spark, modified_dir),
        jobs.genre_inference(spark, awkward_data),
    )


@pytest.mark.parametrize("source", ["awkward_data", "large_data"])
def test_association_rules_match_brute_force(spark, request, source):
    data_dir = request.getfixturevalue(source)
    baskets = [
        sorted(genres)
        for genres in latest_genres(read_rows(data_dir, "artist_details")).values()
        if genres
    ]
    itemset_counts = Counter(
        itemset
        for basket in baskets
        for size in range(len(basket))
        for itemset in combinations(basket, size + 1)
    )
    expected = []
    for genres, count in itemset_counts.items():
        for consequent in (
            genres if len(genres) > 1 and count >= max(3, len(baskets) / 1000) else []
        ):
            antecedent = tuple(genre for genre in genres if genre != consequent)
            if (confidence := count / itemset_counts[antecedent]) >= 0.5:
                lift = confidence * len(baskets) / itemset_counts[(consequent,)]
                expected.append(
                    (", ".join(antecedent), consequent, count, confidence, lift)
                )
    assert_rows_equal(jobs.genre_association_rules(spark, data_dir), expected)


def test_segments_are_compact_and_deterministic(
    spark, medium_data, tmp_path, warehouse
):
    segments_df = jobs.artist_segments(spark, medium_data, warehouse.root)
    artists_pdf = segments_df.toPandas()
    features = artists_pdf[["avg_popularity", "avg_year", "shared_fraction"]].assign(
        output=np.log(artists_pdf.track_count)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(artists_pdf.segment).mean()
    squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(8))
    assert np.mean(squared_distances.argmin(axis=1) == artists_pdf.segment) >= 0.98
    assert (
        squared_distances[np.arange(len(artists_pdf)), artists_pdf.segment].sum()
        <= 0.4 * (features.values**2).sum()
    )
    assert warehouse.table("artist_segment_centers").read().count() == 8 * 4

    shuffled_rows = read_tracks(medium_data)
    Random(0).shuffle(shuffled_rows)
    assert_rows_equal(
        jobs.artist_segments(
            spark, write_inputs(tmp_path / "data", historic_tracks=shuffled_rows)
        ),
        segments_df,
    )


@pytest.mark.parametrize("artists", ["Ann", "Ann, Bo, Cy"])
def test_identical_artists_share_a_segment(spark, tmp_path, artists):
    rows = [
        {
            "track_uri": "a",
            "artist_names": artists,
            "popularity": 40,
            "release_date": 0,
        },
        {"artist_names": "Dee"},
    ]
    expected = [
        (name, 1, 40.0, 1970.0, float("," in artists), 0) for name in listed(artists)
    ]
    assert_rows_equal(
        jobs.artist_segments(spark, write_inputs(tmp_path, live_tracks=rows)), expected
    )


def split_train_holdout(data_dir: str) -> tuple[dict[str, set[str]], dict[str, str]]:
    first_added_at = defaultdict(dict)
    for row in read_tracks(data_dir):
        curator = row["added_by"]
        track = row["track_uri"]
        added_at = row["added_at"]
        if None not in (curator, track, added_at):
            first_added_at[curator][track] = min(
                added_at, first_added_at[curator].get(track, added_at)
            )
    holdout = {
        name: max(zip(tracks.values(), tracks))[1]
        for name, tracks in first_added_at.items()
        if len(tracks) >= 5
    }
    return {
        name: tracks.keys() - {holdout.get(name)}
        for name, tracks in first_added_at.items()
    }, holdout


@pytest.mark.parametrize("source, least_gain", [("awkward_data", 0), ("large_data", 3)])
def test_recommendations_are_unseen_complete_and_meet_hit_rate_target(
    spark, request, warehouse, source, least_gain
):
    data_dir = request.getfixturevalue(source)
    train, holdout = split_train_holdout(data_dir)
    curator_counts = Counter(track for tracks in train.values() for track in tracks)
    recommendations = defaultdict(dict)
    for curator, position, track in rows_of(
        jobs.curator_recommendations(spark, data_dir, warehouse.root)
    ):
        recommendations[curator][track] = position
    for curator, tracks in train.items():
        assert all(
            track in curator_counts and track not in tracks
            for track in recommendations[curator]
        )
        assert sorted(recommendations[curator].values()) == list(
            range(1, min(20, len(curator_counts) - len(tracks)) + 1)
        )

    popularity_ranking = sorted(
        curator_counts, key=lambda track: (-curator_counts[track], track)
    )
    hits = sum(track in recommendations[curator] for curator, track in holdout.items())
    baseline_recs = {
        name: list(islice((uri for uri in popularity_ranking if uri not in tracks), 20))
        for name, tracks in train.items()
    }
    baseline_hits = sum(
        track in baseline_recs[curator] for curator, track in holdout.items()
    )
    assert hits >= least_gain * baseline_hits
    report = read_report(warehouse, "curator_recommendations")
    assert list(report) == pytest.approx(
        [len(holdout), hits / len(holdout), baseline_hits / len(holdout)]
    )

    baseline_df = generate_candidates(
        materialize(split_interactions(read_all_tracks(spark, data_dir)))
    ).where("is_baseline")
    expected = [
        (name, rank, uri)
        for name, uris in baseline_recs.items()
        for rank, uri in enumerate(uris, 1)
    ]
    assert_rows_equal(baseline_df.select("added_by", "place", "track_uri"), expected)


def test_recommendations_use_every_artist_in_curator_history(spark, tmp_path):
    def make_addition(curator: str, artist: int, track: str, hour: int = 0) -> dict:
        return {
            "added_by": curator,
            "artist_uri": str(artist),
            "track_uri": f"{track} {artist}",
            "added_at": timestamp_at(hour),
        }

    rows = [make_addition("ann", artist, "known") for artist in range(20)] + [
        make_addition("ann", 99, "held out", hour=1)
    ]
    rows += [make_addition(f"fan {artist}", artist, "new") for artist in range(20)]
    rows += [
        make_addition(curator, artist, "hit")
        for curator in ("bo", "cy")
        for artist in range(50, 80)
    ]
    result_df = jobs.curator_recommendations(
        spark, write_inputs(tmp_path, live_tracks=rows)
    ).where("added_by = 'ann'")
    assert_rows_equal(
        result_df.select("track_uri"), [(f"new {artist}",) for artist in range(20)]
    )


def test_track_profile_combines_tags_from_all_rows(spark):
    rows = [
        {"artist_uri": "a, b", "artist_genres": "folk"},
        {"artist_uri": "c,a", "artist_genres": "pop, "},
    ]
    profiles_df = TagModel(POPULARITY, "unused").profiles(
        create_input_df(
            spark, "live_tracks", [row | {"track_uri": "t"} for row in rows]
        )
    )
    assert_rows_equal(
        profiles_df.groupBy("kind").count(),
        [("lead", 2), ("artist", 3), ("genre", 2), ("explicit", 1)],
    )


def test_genre_inference_counts_low_weight_votes(spark, tmp_path):
    genres = {f"{n}x": [f"rare {n:02}"] for n in range(30)} | {
        "ax": ["common"],
        "bx": ["common"],
        "new": [],
    }
    rows = [
        {"added_by": "ann", "artist_uri": f"music:artist:{artist_id}"}
        for artist_id in genres
        if "common" not in genres[artist_id]
    ]
    data_dir = write_inputs(
        tmp_path, artist_details=make_artist_lookups(genres), live_tracks=rows
    )
    assert_rows_equal(
        jobs.genre_inference(spark, data_dir), [("new", "unlabeled", "rare 00")]
    )


def test_embeddings_predict_held_out_collaborations(spark, medium_data, tmp_path):
    def get_artist_pairs(rows: list[dict]) -> set[tuple[str, str]]:
        return {
            pair
            for row in rows
            for pair in combinations(sorted(set(listed(row["artist_uri"]))), 2)
        }

    tracks = read_tracks(medium_data)
    train_tracks = [row for row in tracks if not is_in_test_split(row["track_uri"])]
    data_dir = write_inputs(
        tmp_path,
        historic_tracks=train_tracks,
        artist_details=read_rows(medium_data, "artist_details"),
    )
    embeddings_df = jobs.artist_embeddings(spark, data_dir)
    uris, vectors = zip(*rows_of(embeddings_df, "artist_uri", "embedding"))
    similarity = np.array(vectors) @ np.array(vectors).T
    assert np.diag(similarity) == pytest.approx(1, abs=1e-5)

    holdout_pairs = [
        (uris.index(a), uris.index(b))
        for a, b in get_artist_pairs(tracks) - get_artist_pairs(train_tracks)
        if a in uris and b in uris
    ]
    assert len(holdout_pairs) > 20
    assert (
        np.mean([np.mean(similarity[a] < similarity[a, b]) for a, b in holdout_pairs])
        > 0.75
    )
    nearest_uris = [uris[i] for i in np.argsort(-similarity[0])[1:4]]
    assert [
        row.artist_uri
        for row in find_nearest_artists(embeddings_df, uris[0], 3).collect()
    ] == nearest_uris


def test_every_artist_has_unit_norm_embedding(spark, awkward_data):
    credited_uris = {
        uri for row in read_tracks(awkward_data) for uri in listed(row["artist_uri"])
    }
    lookup_uris = {
        f"music:artist:{row['artist_id']}"
        for row in read_rows(awkward_data, "artist_details")
    }
    vectors = dict(
        rows_of(jobs.artist_embeddings(spark, awkward_data), "artist_uri", "embedding")
    )
    assert vectors.keys() == credited_uris | lookup_uris
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-5)
