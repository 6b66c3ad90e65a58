"""Link prediction: new collaborators for each artist, ranked by exact common-neighbour counts.

Enumerating all two-hop paths would pair up all neighbours of a supernode and all members of a large line-up.
Paths are therefore expanded only through *regular* (low-degree) nodes. Supernodes and ensemble sections are
*hubs*, and the common neighbours they contribute are derived from artist-to-hub edges.

Artists with identical hub edges share a *profile* and rank candidates identically, so one top-k ranking serves
them all. Profiles with only a few supernodes skip pairwise comparison with each other and use one ranking per
subset of supernodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, size

from trackmart.graph.network import CollaborationGraph, EnsembleSections, degrees
from trackmart.operators.joins import skew_join
from trackmart.operators.pairs import tiled_join
from trackmart.operators.ranking import top_per_group
from trackmart.operators.rows import union_all
from trackmart.operators.sets import group_identical_sets
from trackmart.sources.scratch import materialize

MAX_SUGGESTIONS = 5
MIN_COMMON_NEIGHBORS = 2
SUPERNODE_DEGREE = 500
# Two-hop paths within a line-up grow cubically with its size, so the ensemble threshold is lower here than elsewhere.
MAX_EXPANDED_LINEUP_SIZE = 32
MAX_SUBSET_SUPERNODES = 8

_PAIR_KEY = ["artist", "partner"]
# If either edge covers the whole hub, the overlap is the smaller weight. Otherwise the two-hop paths count it.
_OVERLAP_CONDITION = "is_whole OR partner_is_whole"
_OVERLAP_COUNT_EXPR = "least(weight, partner_weight) AS common"


def suggestions(
    credits: DataFrame,
    star_degree: int = SUPERNODE_DEGREE,
    ensemble_size: int = MAX_EXPANDED_LINEUP_SIZE,
    max_subset_supernodes: int = MAX_SUBSET_SUPERNODES,
) -> DataFrame:
    """Return each artist's top non-adjacent candidates. The three thresholds affect performance, never the result."""
    sections = CollaborationGraph(credits, ensemble_size).sections
    edges = sections.outside_links
    artist_degrees = materialize(degrees(edges))
    supernodes = artist_degrees.filter(col("degree") > star_degree).select("artist")
    hub_edges = materialize(_build_hub_edges(sections, supernodes))

    # Each source gives a lower bound, and their maximum is exact for any pair that can rank in the top k.
    supernode_hub_edges = skew_join(hub_edges, supernodes, ["artist"], "left_semi")
    counts = [
        _count_common_via_regular_nodes(
            skew_join(edges, supernodes, ["artist"], "left_anti"), hub_edges
        ),
        _count_common_via_hubs(supernode_hub_edges, hub_edges),
        _find_candidates_by_profile(
            hub_edges, sections, artist_degrees, star_degree, max_subset_supernodes
        ),
    ]
    candidates = (
        union_all(counts)
        .filter(f"common >= {MIN_COMMON_NEIGHBORS} AND artist != partner")
        .groupBy(_PAIR_KEY)
        .agg(F.max("common").alias("common"))
    )
    non_adjacent = sections.apart(
        skew_join(candidates, edges.select(_PAIR_KEY), _PAIR_KEY, "left_anti")
    )
    top_candidates = top_per_group(
        non_adjacent,
        ["artist"],
        [desc("common"), "partner"],
        MAX_SUGGESTIONS,
        "match_position",
    )
    return top_candidates.selectExpr(
        "artist AS artist_name",
        "match_position",
        "partner AS suggested_artist",
        "common AS common_collaborators",
    )


def _build_hub_edges(sections: EnsembleSections, supernodes: DataFrame) -> DataFrame:
    """Build edges from `artist` to `hub`, with the artist's number of collaborators in that hub as `weight`.

    `is_whole` marks edges that cover the entire hub: to a supernode, which is a single-member hub, or to a section
    through a shared ensemble. Artist names never contain a comma, so a comma prefix distinguishes sections.
    """
    edges = sections.outside_links
    to_supernodes = skew_join(
        edges, supernodes.toDF("partner"), ["partner"], "left_semi"
    )
    to_adjacent_sections = skew_join(sections.members, sections.meetings, ["section"])
    to_section_members = (
        edges.filter("other IS NOT NULL").groupBy("artist", "other").count()
    )
    return (
        to_supernodes.selectExpr(
            "artist", "partner AS hub", "1L AS weight", "true AS is_whole"
        )
        .union(
            to_adjacent_sections.selectExpr(
                "artist", "concat(',', other)", "size", "true"
            )
        )
        .union(
            to_section_members.selectExpr(
                "artist", "concat(',', other)", "count", "false"
            )
        )
    )


def _rename_as_partner(hub_edges: DataFrame) -> DataFrame:
    return hub_edges.toDF("partner", "hub", "partner_weight", "partner_is_whole")


def _count_common_via_hubs(
    source_hub_edges: DataFrame, hub_edges: DataFrame
) -> DataFrame:
    """Count `common` neighbours in hubs between each artist in `source_hub_edges` and each `partner` in `hub_edges`."""
    overlaps = (
        tiled_join(_rename_as_partner(hub_edges), source_hub_edges, ["hub"])
        .filter(_OVERLAP_CONDITION)
        .selectExpr(*_PAIR_KEY, _OVERLAP_COUNT_EXPR)
    )
    return overlaps.groupBy(_PAIR_KEY).agg(F.sum("common").alias("common"))


def _count_common_via_regular_nodes(
    regular_edges: DataFrame, hub_edges: DataFrame
) -> DataFrame:
    """Count all common neighbours, including those in hubs, for pairs that share a regular neighbour."""
    adjacency = regular_edges.selectExpr("artist AS middle", "partner")
    wedges = tiled_join(
        adjacency.toDF("middle", "artist"), adjacency, ["middle"]
    ).filter("artist < partner")
    wedge_counts = materialize(
        wedges.groupBy(_PAIR_KEY).agg(count("*").alias("common"))
    )
    shared_hubs = skew_join(
        skew_join(wedge_counts, hub_edges, ["artist"]),
        _rename_as_partner(hub_edges),
        ["partner", "hub"],
    )
    partial_counts = wedge_counts.union(
        shared_hubs.filter(_OVERLAP_CONDITION).selectExpr(
            *_PAIR_KEY, _OVERLAP_COUNT_EXPR
        )
    )
    return _symmetrize_pairs(
        partial_counts.groupBy(_PAIR_KEY).agg(F.sum("common").alias("common"))
    )


def _find_candidates_by_profile(
    hub_edges: DataFrame,
    sections: EnsembleSections,
    artist_degrees: DataFrame,
    supernode_degree: int,
    max_subset_supernodes: int,
) -> DataFrame:
    """Find and score the candidates that could reach each regular artist's top k through hubs alone.

    Candidates come from *pools*, each either a profile or all artists adjacent to some subset of supernodes.
    Only the artist and their existing neighbours are excluded later, so rankings can be truncated at
    degree + 1 + `MAX_SUGGESTIONS`.
    """
    max_depth = supernode_degree + 1 + MAX_SUGGESTIONS
    identical_sets = group_identical_sets(
        hub_edges.selectExpr(
            "artist AS set_id", "concat_ws(',', weight, is_whole, hub) AS item"
        )
    )
    members = materialize(
        skew_join(
            identical_sets.withColumnRenamed("set_id", "artist"),
            artist_degrees,
            ["artist"],
            "left",
        ).selectExpr(
            "artist",
            "original AS profile",
            f"coalesce(degree, 0) + {1 + MAX_SUGGESTIONS} AS depth",
        )
    )
    profile_edges = materialize(
        skew_join(
            hub_edges, members.filter("artist = profile"), ["artist"], "left_semi"
        )
    )
    simple_profiles, subsets = _enumerate_supernode_subsets(
        profile_edges, max_subset_supernodes
    )
    complex_profile_edges = skew_join(
        profile_edges, simple_profiles, ["artist"], "left_anti"
    )
    overlaps = _symmetrize_pairs(
        sections.apart(_count_common_via_hubs(complex_profile_edges, profile_edges))
    )

    pool_scores = subsets.union(overlaps).filter(col("common") >= MIN_COMMON_NEIGHBORS)
    pools = subsets.drop("common").union(
        members.filter("artist = profile").select("profile", "artist")
    )
    candidates = members.selectExpr("profile", "artist AS partner")
    top_per_profile = top_per_group(
        candidates, ["profile"], ["partner"], max_depth, "place"
    )
    top_per_pool = top_per_group(
        skew_join(top_per_profile, pools, ["profile"]),
        ["pool"],
        ["partner"],
        max_depth,
        "place",
    )

    regular_artists = members.filter(col("depth") <= max_depth)
    depths = regular_artists.groupBy("profile").agg(F.max("depth").alias("depth"))
    shortlists = (
        skew_join(
            skew_join(pool_scores, depths, ["profile"]),
            top_per_pool.drop("profile"),
            ["pool"],
        )
        .filter("place <= depth")
        .groupBy("profile", "partner")
        .agg(F.max("common").alias("common"))
    )
    rankings = top_per_group(
        shortlists, ["profile"], [desc("common"), "partner"], max_depth, "place"
    )
    required_ranks = regular_artists.withColumn(
        "place", expr("explode(sequence(1, int(depth)))")
    )
    return skew_join(required_ranks, rankings, ["profile", "place"]).select(
        *_PAIR_KEY, "common"
    )


def _enumerate_supernode_subsets(
    profile_edges: DataFrame, max_subset_supernodes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the profiles with no ensemble and few supernodes, and each supernode subset as a `pool` scored by size."""
    profile_flags = profile_edges.groupBy("artist").agg(
        expr(
            f"count_if(is_whole) <= {max_subset_supernodes} AND NOT any(is_whole AND startswith(hub, ',')) AS is_plain"
        )
    )
    simple_profiles = materialize(
        skew_join(
            profile_edges, profile_flags.filter("is_plain"), ["artist"], "left_semi"
        )
        .groupBy("artist")
        .agg(expr("sort_array(collect_list(IF(is_whole, hub, NULL))) AS stars"))
    )
    subsets = (
        simple_profiles.selectExpr(
            "*", "explode(sequence(0, shiftleft(1, size(stars)) - 1)) AS choice"
        )
        .selectExpr(
            "artist", "filter(stars, (star, at) -> getbit(choice, at) = 1) AS chosen"
        )
        .filter(size("chosen") >= MIN_COMMON_NEIGHBORS)
        .selectExpr(
            "artist AS profile",
            "concat(',', array_join(chosen, ',')) AS pool",
            "size(chosen) AS common",
        )
    )
    return simple_profiles, subsets


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, artist, partner, partner, artist) AS (artist, partner)", "common"
    )
