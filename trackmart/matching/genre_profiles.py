"""Exact nearest-neighbour search over artists' genres, without comparing all pairs of artists in a genre.

The similarity of two artists depends only on their shared genres and on how many genres each has. Among
artists with the same genre count and a given subset of genres, those with the smallest IDs therefore rank
first for any artist who shares that subset. Only a few candidates are needed per subset and genre count.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from trackmart.feeds.lookups import get_latest_genres
from trackmart.operators.joins import skew_join
from trackmart.operators.ranking import top_per_group
from trackmart.operators.sets import set_similarity_join
from trackmart.sources.scratch import materialize, materialize_with_metrics

MAX_MATCHES = 5
LONG_LIST_THRESHOLD = 8

# Keep one extra candidate, because a self-match may be filtered out later.
_MAX_CANDIDATES = MAX_MATCHES + 1


def find_similar_artists(
    artist_lookups: DataFrame, long_list_threshold: int = LONG_LIST_THRESHOLD
) -> DataFrame:
    """Return up to five matches per artist with Jaccard similarity >= 0.5, ranked by similarity, then ID.

    Lists of more than `long_list_threshold` genres have too many subsets to enumerate and use a similarity
    join instead. The threshold affects only performance, not the result.
    """
    artists, metrics = materialize_with_metrics(
        get_latest_genres(artist_lookups).filter("size(genres) > 0"),
        longest=expr("coalesce(max(size(genres)), 0)"),
    )
    top_artists = top_per_group(
        artists, ["genres"], ["artist_id"], _MAX_CANDIDATES, "place"
    )
    candidates = _candidates_by_subsets(
        top_artists.filter(f"size(genres) <= {long_list_threshold}")
    )
    if metrics["longest"] > long_list_threshold:
        candidates = candidates.unionByName(
            _candidates_by_similarity_join(top_artists, long_list_threshold)
        )

    scored = (
        candidates.groupBy("genres", "other_id", "other_size")
        .agg(expr("int(max(shared)) AS shared"))
        .withColumn("similarity", expr("shared / (size(genres) + other_size - shared)"))
    )
    shortlists = (
        top_per_group(
            scored,
            ["genres"],
            [desc("similarity"), "other_id"],
            _MAX_CANDIDATES,
            "place",
        )
        .groupBy("genres")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, other_id, shared, similarity))) AS shortlist"
            )
        )
    )
    matches_expr = f"slice(filter(shortlist, other -> other.other_id != artist_id), 1, {MAX_MATCHES})"
    return (
        skew_join(artists, shortlists, ["genres"])
        .selectExpr("artist_id", f"posexplode({matches_expr}) AS (place, match)")
        .selectExpr(
            "artist_id",
            "place + 1 AS match_position",
            "match.other_id AS similar_artist_id",
            "match.shared AS shared_genres",
            "match.similarity",
        )
    )


def _candidates_by_subsets(top_artists: DataFrame) -> DataFrame:
    """Generate candidates for each genre list from every subset that contains at least half of its genres."""
    subsets = (
        top_artists.withColumn(
            "mask", expr("explode(sequence(1, shiftleft(1, size(genres)) - 1))")
        )
        .filter("2 * bit_count(mask) >= size(genres)")
        .withColumn(
            "subset", expr("filter(genres, (genre, bit) -> bit_get(mask, bit) = 1)")
        )
    )
    subset_artists = subsets.selectExpr(
        "subset", "artist_id AS other_id", "size(genres) AS other_size"
    )
    candidates = top_per_group(
        subset_artists, ["subset", "other_size"], ["other_id"], _MAX_CANDIDATES, "place"
    )
    return (
        skew_join(
            subsets.filter("place = 1").select("genres", "subset"),
            candidates,
            ["subset"],
        )
        .filter("3 * size(subset) >= size(genres) + other_size")
        .selectExpr("genres", "other_id", "other_size", "size(subset) AS shared")
    )


def _candidates_by_similarity_join(
    top_artists: DataFrame, long_list_threshold: int
) -> DataFrame:
    """Generate candidates from pairs of similar genre lists where at least one exceeds `long_list_threshold`."""
    genre_lists = top_artists.filter(
        f"place = 1 AND 2 * size(genres) > {long_list_threshold}"
    )
    memberships = materialize(
        genre_lists.selectExpr("genres AS set_id", "explode(genres) AS item")
    )
    similar_pairs = set_similarity_join(
        memberships, Fraction(1, 2), larger_than=long_list_threshold
    ).selectExpr(
        "stack(2, large_id, small_id, small_id, large_id) AS (genres, other_genres)",
        "shared",
    )
    self_pairs = genre_lists.filter(f"size(genres) > {long_list_threshold}").selectExpr(
        "genres", "genres", "size(genres)"
    )
    candidates = top_artists.selectExpr(
        "genres AS other_genres", "artist_id AS other_id", "size(genres) AS other_size"
    )
    return skew_join(
        similar_pairs.union(self_pairs), candidates, ["other_genres"]
    ).drop("other_genres")
