"""The collaboration graph and its degrees. `credits` is the materialized output of `catalog.track_artists`.

A track's artists form a clique, so its edge count is quadratic in its line-up size. Tracks with a very large
line-up, here called *ensembles*, are therefore never expanded into edges.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from trackmart.catalog import count_artists_per_track
from trackmart.operators.joins import skew_join
from trackmart.operators.pairs import tiled_join
from trackmart.operators.sets import group_identical_sets
from trackmart.sources.scratch import materialize, materialize_with_metrics

ENSEMBLE_SIZE = 200


class EnsembleSections:
    """Compressed representation of ensembles. Artists credited on exactly the same ones form a *section*.

    `members` maps each such `artist` to their `section`. `meetings` is the section adjacency table: it pairs
    every `section` with each `other` that shares an ensemble with it, itself included, and holds the `size`
    of the other. `outside_links` are the external edges: those between artists who share no ensemble.
    """

    def __init__(self, ensemble_credits: DataFrame, edges: DataFrame):
        self.members = materialize(assign_sections(ensemble_credits))
        self.meetings = materialize(
            build_section_adjacency(ensemble_credits, self.members)
        )
        self.outside_links = materialize(self.apart(edges))

    def apart(self, pairs: DataFrame) -> DataFrame:
        """Keep the (`artist`, `partner`) pairs that share no ensemble, adding their `section` and `other`, if any."""
        with_artist_section = skew_join(pairs, self.members, ["artist"], "left")
        with_both_sections = skew_join(
            with_artist_section,
            self.members.toDF("partner", "other"),
            ["partner"],
            "left",
        )
        return skew_join(
            with_both_sections, self.meetings, ["section", "other"], "left_anti"
        )

    def reach(self) -> DataFrame:
        """Count as `reach` the external neighbours of each `artist` in `section` adjacent to each `other` section."""
        neighbor_counts = self.outside_links.groupBy(
            "artist", "section", col("other").alias("via")
        ).count()
        return (
            skew_join(
                neighbor_counts, self.meetings.toDF("via", "other", "size"), ["via"]
            )
            .groupBy("artist", "section", "other")
            .agg(F.sum("count").alias("reach"))
        )

    def per_member(self, amounts: DataFrame) -> DataFrame:
        """Sum `amount` per `section` and return that total for each member as (`artist`, `amount`)."""
        totals = amounts.groupBy("section").agg(F.sum("amount").alias("amount"))
        return skew_join(self.members, totals, ["section"]).select("artist", "amount")


class CollaborationGraph:
    """The collaboration graph, stored as two DataFrames whose size is linear in the number of credits.

    `links` holds the edges (`artist`, `partner`), in both directions, from tracks with at most `ensemble_size`
    artists, with the number of such tracks as `weight`. `seats` holds the credits of all larger tracks, with
    their `lineup_size`.
    """

    def __init__(self, credits: DataFrame, ensemble_size: int = ENSEMBLE_SIZE):
        large_lineups = count_artists_per_track(credits).filter(
            f"lineup_size > {ensemble_size}"
        )
        ensembles, metrics = materialize_with_metrics(large_lineups, tracks=count("*"))
        self.has_ensembles = metrics["tracks"] > 0
        if not self.has_ensembles:
            # An explicitly empty relation lets the optimizer prune every ensemble-only step.
            ensembles = ensembles.limit(0)
        regular_credits = skew_join(credits, ensembles, ["track_uri"], "left_anti")
        self.artists = artists(credits)
        ensemble_credits = skew_join(credits, ensembles, ["track_uri"])
        self.seats = (
            materialize(ensemble_credits) if self.has_ensembles else ensemble_credits
        )
        self.links = materialize(
            regular_credits.selectExpr("track_uri", "artist_name AS artist")
            .join(
                regular_credits.selectExpr("track_uri", "artist_name AS partner"),
                "track_uri",
            )
            .filter("artist != partner")
            .groupBy("artist", "partner")
            .agg(count("*").alias("weight"))
        )

    @cached_property
    def sections(self) -> EnsembleSections:
        return EnsembleSections(self.seats, self.links)

    def degrees(self) -> DataFrame:
        """Return the exact number of collaborators (`degree`) of each non-isolated `artist`."""
        if not self.has_ensembles:
            return degrees(self.links)
        ensemble_neighbor_counts = self.sections.meetings.selectExpr(
            "section", "size - int(other = section) AS amount"
        )
        partial_degrees = degrees(self.sections.outside_links).union(
            self.sections.per_member(ensemble_neighbor_counts)
        )
        return partial_degrees.groupBy("artist").agg(F.sum("degree").alias("degree"))


def assign_sections(credits: DataFrame) -> DataFrame:
    """Assign each `artist` a `section`, identified by the smallest name among artists with the same tracks."""
    identical_sets = group_identical_sets(
        credits.selectExpr("artist_name AS set_id", "track_uri AS item")
    )
    return identical_sets.selectExpr("set_id AS artist", "original AS section")


def build_section_adjacency(credits: DataFrame, members: DataFrame) -> DataFrame:
    """Pair every `section` with each `other` that shares a track with it, itself included, and the other's `size`."""
    sizes = members.groupBy("section").agg(count("*").alias("size"))
    track_sections = materialize(
        skew_join(
            credits.selectExpr("track_uri", "artist_name AS section"),
            sizes,
            ["section"],
        )
    )
    pairs = tiled_join(
        track_sections.drop("size"),
        track_sections.toDF("track_uri", "other", "size"),
        ["track_uri"],
    )
    return pairs.select("section", "other", "size").distinct()


def artists(credits: DataFrame) -> DataFrame:
    """Return every distinct `artist_name`, including isolated artists."""
    return credits.select("artist_name").distinct()


def degrees(edges: DataFrame) -> DataFrame:
    """Return the `degree` of each `artist` in `edges`."""
    return edges.groupBy("artist").agg(count("*").alias("degree"))


def with_degrees(edges: DataFrame, artist_degrees: DataFrame) -> DataFrame:
    """Add `degree` and `partner_degree` to each edge, both looked up in `artist_degrees`."""
    with_artist_degree = skew_join(edges, artist_degrees, ["artist"])
    return skew_join(
        with_artist_degree,
        artist_degrees.toDF("partner", "partner_degree"),
        ["partner"],
    )
