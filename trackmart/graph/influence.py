"""Weighted PageRank over the collaboration graph.

Within an ensemble, contributions are aggregated per track instead of sent along edges: each member contributes
once and receives the sum of the others' contributions. That gives the same sums with one row per member rather
than one per pair.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from trackmart.graph.network import CollaborationGraph
from trackmart.operators.joins import skew_join
from trackmart.sources.scratch import materialize, materialize_with_metrics

DAMPING = 0.85
BASE_SCORE = 0.15
CHECKPOINT_INTERVAL = 6
# With ensembles, each iteration reads its input twice, doubling the size of the query plan.
POOLED_CHECKPOINT_INTERVAL = 2


def influence(graph: CollaborationGraph, tolerance: float = 0.001) -> DataFrame:
    """Compute each artist's weighted degree (`strength`) and PageRank (`influence`) to a relative `tolerance`.

    Iterates until no residual exceeds `tolerance * BASE_SCORE`. That bounds each score's relative error
    by `tolerance`, because the inverse of the system matrix is non-negative.
    Chebyshev acceleration converges in about a third of the plain power method's iterations.
    """
    strengths, strength_metrics = materialize_with_metrics(
        _compute_weighted_degrees(graph), mean=expr("coalesce(avg(strength), 1)")
    )
    transitions = materialize(_compute_transition_weights(graph, strengths))
    ensemble_credits = (
        materialize(skew_join(graph.seats, strengths, ["artist_name"]))
        if graph.has_ensembles
        else None
    )
    initial_score = f"{BASE_SCORE}D + {DAMPING / strength_metrics['mean']}D * strength"
    scores = strengths.selectExpr(
        "artist_name", f"{initial_score} AS score", f"{initial_score} AS last_score"
    )

    momenta = _chebyshev_momenta()
    residual = float("inf")
    while residual > tolerance * BASE_SCORE:
        previous_scores = scores
        for _ in range(
            POOLED_CHECKPOINT_INTERVAL if graph.has_ensembles else CHECKPOINT_INTERVAL
        ):
            scores = _run_pagerank_iteration(
                scores, transitions, ensemble_credits, next(momenta)
            )
        scores, score_metrics = materialize_with_metrics(
            scores,
            replacing=previous_scores,
            error=expr("coalesce(max(abs(influence - last_score)), 0)"),
        )
        residual = score_metrics["error"]

    return (
        graph.artists.join(strengths.join(scores, "artist_name"), "artist_name", "left")
        .select("artist_name", "strength", "influence")
        .fillna({"strength": 0, "influence": BASE_SCORE})
    )


def _compute_weighted_degrees(graph: CollaborationGraph) -> DataFrame:
    """Return each non-isolated artist's total edge weight (`strength`) and number of `ensembles`."""
    return (
        graph.links.selectExpr("artist AS artist_name", "weight", "false AS is_seat")
        .union(graph.seats.selectExpr("artist_name", "lineup_size - 1", "true"))
        .groupBy("artist_name")
        .agg(F.sum("weight").alias("strength"), count_if("is_seat").alias("ensembles"))
    )


def _compute_transition_weights(
    graph: CollaborationGraph, strengths: DataFrame
) -> DataFrame:
    """Compute the `share` of each artist's score that goes to each `partner`.

    A negative self-loop cancels the artist's own contributions to the ensemble totals. It also carries
    their previous scores through an iteration, which saves a join.
    """
    edges = skew_join(
        graph.links.withColumnRenamed("artist", "artist_name"),
        strengths,
        ["artist_name"],
    )
    transitions = edges.selectExpr(
        "artist_name", "partner", "weight / strength AS share"
    )
    return transitions.union(
        strengths.selectExpr("artist_name", "artist_name", "-ensembles / strength")
    )


def _run_pagerank_iteration(
    scores: DataFrame,
    transitions: DataFrame,
    ensemble_credits: DataFrame | None,
    momentum: float,
) -> DataFrame:
    """Compute the plain PageRank update as `influence` and extrapolate it by `momentum` to get the next `score`."""
    contributions = skew_join(transitions, scores, ["artist_name"]).withColumn(
        "amount", expr("score * share")
    )
    if ensemble_credits is not None:
        member_scores = skew_join(ensemble_credits, scores, ["artist_name"])
        ensemble_totals = member_scores.groupBy("track_uri").agg(
            expr("sum(score / strength) AS amount")
        )
        ensemble_contributions = skew_join(
            ensemble_credits, ensemble_totals, ["track_uri"]
        ).selectExpr("artist_name AS partner", "amount")
        contributions = contributions.unionByName(
            ensemble_contributions, allowMissingColumns=True
        )
    return (
        contributions.groupBy("partner")
        .agg(
            expr(f"{BASE_SCORE}D + {DAMPING}D * sum(amount) AS influence"),
            expr("max(score) FILTER (WHERE artist_name = partner) AS last_score"),
            expr("max(last_score) FILTER (WHERE artist_name = partner) AS older"),
        )
        .selectExpr(
            "partner AS artist_name",
            "influence",
            "last_score",
            f"older + {momentum}D * (influence - older) AS score",
        )
    )


def _chebyshev_momenta() -> Iterator[float]:
    yield 1.0
    momentum = 2.0
    while True:
        momentum = 1 / (1 - DAMPING**2 * momentum / 4)
        yield momentum
