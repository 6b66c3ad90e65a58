"""Community detection on the collaboration graph by greedy modularity maximization.

Artists with identical sets of shared tracks start in one community, whose exact edge counts are derived from
the community sizes. In each iteration, all communities pick in parallel the neighbour with the highest
modularity gain, and the graph is contracted, so later iterations are far smaller. This repeats until no merge
increases modularity. Communities merge only along edges and therefore stay connected. Gains are integers and
ties are broken by a hash of the names, which makes the result independent of partitioning.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from trackmart.catalog import count_artists_per_track
from trackmart.graph.network import build_section_adjacency, assign_sections
from trackmart.operators.joins import skew_join
from trackmart.session import run_concurrently
from trackmart.sources.scratch import materialize, materialize_with_metrics, release

log = logging.getLogger(__name__)


def detect_communities(credits: DataFrame) -> DataFrame:
    """Return each non-isolated artist's `community`, labelled by its minimum artist name, and `community_size`."""
    shared_credits = materialize(
        skew_join(
            credits,
            count_artists_per_track(credits).filter("lineup_size > 1"),
            ["track_uri"],
        )
    )
    members = materialize(assign_sections(shared_credits))
    edges, edge_metrics = materialize_with_metrics(
        _build_weighted_edges(shared_credits, members),
        link_ends=expr("coalesce(sum(weight), 0)"),
    )
    release(shared_credits)
    while True:
        communities, merge_metrics = materialize_with_metrics(
            _find_best_merges(edges, edge_metrics["link_ends"]),
            willing=count("best"),
            surplus=expr(
                f"sum(CAST(inside AS decimal(18)) * {edge_metrics['link_ends']} - volume * volume)"
            ),
        )
        if not merge_metrics["willing"]:
            break
        edges, members = _apply_merges(
            edges,
            members,
            materialize(_select_merges(communities), replacing=communities),
        )
    release(edges, communities)
    log.info(
        "Found communities with modularity %.4f",
        (merge_metrics["surplus"] or 0) / max(edge_metrics["link_ends"], 1) ** 2,
    )

    labels = members.groupBy("section").agg(
        expr("min(artist) AS community"), expr("count(*) AS community_size")
    )
    return (
        skew_join(members, labels, ["section"])
        .drop("section")
        .withColumnRenamed("artist", "artist_name")
    )


def _build_weighted_edges(credits: DataFrame, members: DataFrame) -> DataFrame:
    """Count the edge endpoints (`weight`) from each community (`artist`) to each `partner` community and itself."""
    sizes = members.groupBy("section").agg(count("*").alias("own_size"))
    return skew_join(
        build_section_adjacency(credits, members), sizes, ["section"]
    ).selectExpr(
        "section AS artist",
        "other AS partner",
        "own_size * (size - int(other = section)) AS weight",
    )


def _find_best_merges(edges: DataFrame, total_volume: int) -> DataFrame:
    """Return each community's `volume`, internal weight (`inside`) and `best` merge with a positive gain, if any."""
    volumes = edges.groupBy("artist").agg(
        expr("CAST(sum(weight) AS decimal(18)) AS volume")
    )
    with_volume = skew_join(edges, volumes, ["artist"])
    candidates = skew_join(
        with_volume, volumes.toDF("partner", "partner_volume"), ["partner"]
    ).selectExpr(
        "*",
        f"CAST(weight AS decimal(18)) * {total_volume} - volume * partner_volume AS gain",
        "xxhash64(least(artist, partner), greatest(artist, partner)) AS lot",
    )
    return candidates.groupBy("artist", "volume").agg(
        expr("sum(IF(artist = partner, weight, 0)) AS inside"),
        expr(
            "max(struct(gain, lot, partner, partner_volume)) FILTER (WHERE artist != partner AND gain > 0) AS best"
        ),
    )


def _select_merges(communities: DataFrame) -> DataFrame:
    """Select merges of a source (`joiner`) into a larger target (`host`) that is not itself a source.

    Merging two sources into one target reduces the gain by at most the product of their volumes. The best
    candidate is always accepted, and any other only if its gain exceeds its share of that penalty, so every
    iteration increases modularity.
    """
    proposals = communities.filter(
        "best.partner_volume > volume OR (best.partner_volume = volume AND best.partner > artist)"
    ).selectExpr("artist AS joiner", "best.partner AS host", "best.gain", "volume")
    candidates = skew_join(
        proposals, proposals.selectExpr("joiner AS host"), ["host"], "left_anti"
    )
    target_stats = proposals.groupBy("host").agg(
        expr("max(struct(gain, joiner, volume)) AS first"),
        expr("CAST(sum(volume) AS decimal(18)) AS waiting"),
    )
    return (
        skew_join(candidates, target_stats, ["host"])
        .filter(
            "joiner = first.joiner OR gain + gain > volume * (waiting + first.volume - volume)"
        )
        .select("joiner", "host")
    )


def _apply_merges(
    edges: DataFrame, members: DataFrame, merges: DataFrame
) -> list[DataFrame]:
    def relabel(df: DataFrame, community_col: str) -> DataFrame:
        with_target = skew_join(
            df, merges.toDF(community_col, "host"), [community_col], "left"
        )
        return with_target.withColumn(
            community_col, coalesce("host", community_col)
        ).drop("host")

    relabelled = relabel(relabel(edges, "artist"), "partner")
    contracted = relabelled.groupBy("artist", "partner").agg(
        F.sum("weight").alias("weight")
    )
    materialized = run_concurrently(
        edges.sparkSession,
        lambda: materialize(contracted, replacing=edges),
        lambda: materialize(relabel(members, "section"), replacing=members),
    )
    release(merges)
    return materialized
