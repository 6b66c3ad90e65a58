"""Python reference implementations for results that cannot be expressed in SQL."""

from collections import Counter, defaultdict
from itertools import permutations

import numpy as np

from tests.samples import listed


def artists_by_track(tracks: list[dict]) -> dict[str, set[str]]:
    track_artists = defaultdict(set)
    for row in tracks:
        if row.get("track_uri") is not None:
            track_artists[row["track_uri"]].update(listed(row.get("artist_names")))
    return track_artists


def build_adjacency(tracks: list[dict]) -> dict[str, Counter]:
    """Map each artist to their collaborators, weighted by the number of shared tracks."""
    adjacency = {
        artist: Counter()
        for artists in artists_by_track(tracks).values()
        for artist in artists
    }
    for artists in artists_by_track(tracks).values():
        for artist, neighbor in permutations(artists, 2):
            adjacency[artist][neighbor] += 1
    return adjacency


def bfs_distances(adjacency: dict, start) -> dict:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in adjacency[node]:
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def shortest_paths_from_hub(adjacency: dict) -> list[tuple]:
    """Return (artist, distance, predecessor) for paths from the highest-degree artist, breaking ties by name."""
    distances = bfs_distances(
        adjacency, min(adjacency, key=lambda artist: (-len(adjacency[artist]), artist))
    )

    def find_predecessor(artist: str) -> str | None:
        predecessors = [
            neighbor
            for neighbor in adjacency[artist]
            if artist in distances and distances[neighbor] < distances[artist]
        ]
        return min(predecessors, default=None)

    return [
        (artist, distances.get(artist), find_predecessor(artist))
        for artist in adjacency
    ]


def components(adjacency: dict) -> list[tuple]:
    """Return (node, component ID, component size), identifying each connected component by its smallest node."""
    rows_by_node = {}
    for node in sorted(adjacency):
        if node not in rows_by_node:
            members = bfs_distances(adjacency, node)
            rows_by_node |= {member: (member, node, len(members)) for member in members}
    return list(rows_by_node.values())


def page_rank(adjacency: dict[str, Counter]) -> dict[str, float]:
    node_index = {artist: i for i, artist in enumerate(adjacency)}
    coefficients = np.eye(len(node_index))
    for src, weights in adjacency.items():
        for dst, weight in weights.items():
            coefficients[node_index[dst], node_index[src]] -= (
                0.85 * weight / weights.total()
            )
    return dict(
        zip(node_index, np.linalg.solve(coefficients, np.full(len(node_index), 0.15)))
    )


def modularity(adjacency: dict[str, Counter], community: dict[str, str]) -> float:
    edge_communities = [
        (community[artist], community[neighbor])
        for artist in adjacency
        for neighbor in adjacency[artist]
    ]
    volumes = Counter(src for src, _ in edge_communities)
    num_internal_edges = sum(src == dst for src, dst in edge_communities)
    return num_internal_edges / len(edge_communities) - sum(
        (volume / len(edge_communities)) ** 2 for volume in volumes.values()
    )


def suggestions(adjacency: dict[str, Counter]) -> list[tuple]:
    """Return each artist's top five non-adjacent candidates with at least two common collaborators."""
    results = []
    for artist, neighbors in adjacency.items():
        candidates = (
            candidate
            for candidate in adjacency
            if candidate != artist and candidate not in neighbors
        )
        ranked = sorted(
            (-len(neighbors.keys() & adjacency[candidate].keys()), candidate)
            for candidate in candidates
        )
        results += [
            (artist, rank, candidate, -neg_score)
            for rank, (neg_score, candidate) in enumerate(ranked[:5], 1)
            if neg_score <= -2
        ]
    return results
