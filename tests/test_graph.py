"""Tests for the graph jobs against brute-force reference implementations."""

from collections import Counter, defaultdict
from random import Random

import pytest

from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.samples import read_tracks, scratch_folders, make_tracks, write_inputs
from trackmart.catalog import track_artists
from trackmart.graph import jobs
from trackmart.graph.communities import detect_communities
from trackmart.graph.distance import compute_distances_from_hub
from trackmart.graph.influence import influence
from trackmart.graph.network import CollaborationGraph
from trackmart.graph.suggestions import suggestions
from trackmart.graph.triangles import triangles
from trackmart.operators.pairs import tiled_join
from trackmart.sources.inputs import read_all_tracks
from trackmart.sources.scratch import materialize


@pytest.fixture(scope="module")
def shaped_data(tmp_path_factory):
    """Write a graph with three high-degree nodes, a large clique, a long path, an isolated pair and an isolated node."""
    rng = Random(0)
    neighbors = [f"fan {i}" for i in range(60)]
    lineups = [
        [hub, neighbor]
        for hub in ("Sun", "Moon", "🎵")
        for neighbor in rng.sample(neighbors, 40)
    ]
    lineups += [rng.sample(neighbors, 2) for _ in range(40)]
    lineups += [["fan 0", *(f"player {i}" for i in range(25))], ["fan 1", "link 0"]]
    lineups += [[f"link {i}", f"link {i + 1}"] for i in range(16)]
    lineups += [["Ann", "Bo"]] * 3 + [["Loner", "Loner", ""]]
    rows = [*make_tracks(lineups), {"artist_names": "Ann, Sun"}]
    return write_inputs(tmp_path_factory.mktemp("shaped"), historic_tracks=rows * 2)


@pytest.fixture(params=["shaped_data", "awkward_data", "medium_data"])
def data(request):
    return request.getfixturevalue(request.param)


def load_credits(spark, data_dir: str):
    return materialize(track_artists(read_all_tracks(spark, data_dir)))


def test_components_match_brute_force(spark, data):
    assert_rows_equal(
        jobs.collab_components(spark, data),
        brute_force.components(brute_force.build_adjacency(read_tracks(data))),
    )


def test_influence_matches_brute_force(spark, data):
    adjacency = brute_force.build_adjacency(read_tracks(data))
    actual = rows_of(jobs.collab_influence(spark, data))
    assert {name: strength for name, strength, _ in actual} == {
        name: adjacency[name].total() for name in adjacency
    }
    assert {name: score for name, _, score in actual} == pytest.approx(
        brute_force.page_rank(adjacency), rel=0.001
    )


def test_distance_matches_brute_force(spark, data):
    assert_rows_equal(
        jobs.collab_distance(spark, data),
        brute_force.shortest_paths_from_hub(
            brute_force.build_adjacency(read_tracks(data))
        ),
    )


@pytest.mark.parametrize(
    "source, ensemble_size",
    [("shaped_data", 5), ("awkward_data", 4), ("medium_data", 2)],
)
def test_exact_results_are_independent_of_ensemble_threshold(
    spark, request, source, ensemble_size
):
    data_dir = request.getfixturevalue(source)
    adjacency = brute_force.build_adjacency(read_tracks(data_dir))
    graph = CollaborationGraph(load_credits(spark, data_dir), ensemble_size)
    assert_rows_equal(
        graph.degrees(),
        [(name, len(neighbors)) for name, neighbors in adjacency.items() if neighbors],
    )
    assert_rows_equal(
        compute_distances_from_hub(graph),
        brute_force.shortest_paths_from_hub(adjacency),
    )
    assert_matches_sql(triangles(graph), "collab_triangles", data_dir)
    scores = dict(rows_of(influence(graph), "artist_name", "influence"))
    assert scores == pytest.approx(brute_force.page_rank(adjacency), rel=0.001)


def test_large_ensemble_avoids_pairwise_expansion(spark, tmp_path):
    artists = [f"voice {i:05d}" for i in range(30_000)]
    rows = [{"track_uri": "anthem", "artist_names": name} for name in artists]
    data_dir = write_inputs(
        tmp_path,
        historic_tracks=[
            *rows,
            {"track_uri": "duet", "artist_names": f"Ann, {artists[7]}"},
        ],
    )
    assert dict(
        rows_of(jobs.collab_distance(spark, data_dir).groupBy("distance").count())
    ) == {0: 1, 1: 30_000}
    assert rows_of(
        jobs.collab_communities(spark, data_dir).select("community_size").distinct()
    ) == [(2,), (29_999,)]
    counts = rows_of(
        jobs.collab_triangles(spark, data_dir).groupBy("triangles").count()
    )
    assert counts == [(0, 1), (29_999 * 29_998 // 2, 30_000)]


def test_hub_is_min_name_when_graph_has_no_edges(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        live_tracks=[{"track_uri": name, "artist_names": name} for name in ("b", "a")],
    )
    assert_rows_equal(
        jobs.collab_distance(spark, data_dir), [("a", 0, None), ("b", None, None)]
    )
    assert_rows_equal(
        jobs.collab_influence(spark, data_dir), [("a", 0, 0.15), ("b", 0, 0.15)]
    )


def test_communities_are_connected_and_labeled_by_min_member(spark, data):
    adjacency = brute_force.build_adjacency(read_tracks(data))
    actual = rows_of(jobs.collab_communities(spark, data))
    members = defaultdict(set)
    for name, community, _ in actual:
        members[community].add(name)
    internal_adjacency = {
        name: adjacency[name].keys() & members[community]
        for name, community, _ in actual
    }
    assert internal_adjacency.keys() == {name for name in adjacency if adjacency[name]}
    assert sorted(actual) == sorted(brute_force.components(internal_adjacency))


def test_communities_converge_to_high_modularity_independent_of_partitioning(
    spark, large_data
):
    scratch_before = scratch_folders(spark)
    result_df = jobs.collab_communities(spark, large_data)
    assert len(scratch_folders(spark) - scratch_before) <= 4
    adjacency = brute_force.build_adjacency(read_tracks(large_data))
    assignments = dict(rows_of(result_df, "artist_name", "community"))
    assert brute_force.modularity(adjacency, assignments) > 0.7
    edge_counts = Counter(
        (assignments[artist], assignments[neighbor])
        for artist in adjacency
        for neighbor in adjacency[artist]
    )
    volumes = Counter(community for community, _ in edge_counts.elements())
    total_degree = edge_counts.total()
    assert all(
        count * total_degree <= volumes[a] * volumes[b]
        for (a, b), count in edge_counts.items()
        if a != b
    )
    assert_rows_equal(
        detect_communities(load_credits(spark, large_data).repartition(5)), result_df
    )


@pytest.mark.parametrize("size", [200, 201, 2000])
def test_cliques_sharing_one_artist_are_separate_communities(spark, tmp_path, size):
    lineups = [
        ["A star", *(f"band {band} seat {member}" for member in range(size - 1))]
        for band in range(6)
    ]
    result_df = jobs.collab_communities(
        spark, write_inputs(tmp_path, historic_tracks=make_tracks(lineups))
    )
    assert_rows_equal(
        result_df.groupBy("community").count().select("count"),
        [(size,)] + [(size - 1,)] * 5,
    )


def test_triangles_match_sql_with_high_degree_nodes(spark, shaped_data):
    assert_matches_sql(
        jobs.collab_triangles(spark, shaped_data), "collab_triangles", shaped_data
    )


@pytest.mark.parametrize("sizes", [(0, 32, 8), (3, 4, 8), (5, 32, 2), (30, 1, 0)])
def test_suggestions_are_independent_of_skew_thresholds(spark, shaped_data, sizes):
    expected = brute_force.suggestions(
        brute_force.build_adjacency(read_tracks(shaped_data))
    )
    assert_rows_equal(suggestions(load_credits(spark, shaped_data), *sizes), expected)


def test_suggestions_across_overlapping_ensembles(spark, tmp_path):
    rng = Random(0)
    names = [f"artist {i}" for i in range(70)]
    lineups = [names[:20], names[14:30], names[27:45], names[10:18], names[40:52]]
    lineups += [rng.sample(names, 2) for _ in range(90)]
    data_dir = write_inputs(tmp_path, historic_tracks=make_tracks(lineups))
    assert_matches_sql(
        suggestions(load_credits(spark, data_dir), star_degree=3, ensemble_size=5),
        "collab_suggestions",
        data_dir,
    )


def test_suggestion_pairs_scale_linearly_with_clique_size_and_hub_degree(
    spark, tmp_path, monkeypatch
):
    def count_candidate_pairs(size: int) -> int:
        rng, pair_counts = Random(0), []

        def tiled_join_spy(*args):
            pairs_df = tiled_join(*args)
            pair_counts.append(pairs_df.count())
            return pairs_df

        lineups = [
            [f"voice {i}" for i in range(size)],
            ["voice 0", "fan 0"],
            ["voice 1", "fan 0"],
        ]
        for i in range(size):
            lineups += [
                [f"fan {i}", hub]
                for hub in ["Sun", "Moon", *rng.sample("abcdefghijkl", 4)]
            ]
        data_dir = write_inputs(
            tmp_path / str(size), historic_tracks=make_tracks(lineups)
        )
        monkeypatch.setattr("trackmart.graph.suggestions.tiled_join", tiled_join_spy)
        result_df = suggestions(load_credits(spark, data_dir), star_degree=20)
        assert_rows_equal(
            result_df,
            brute_force.suggestions(brute_force.build_adjacency(read_tracks(data_dir))),
        )
        return sum(pair_counts)

    assert count_candidate_pairs(502) < 2.1 * count_candidate_pairs(251)
