"""Track recommendations for curators.

Curators tend to add more tracks by artists they like. Each lead artist has a *chart* that ranks their
tracks by curator count. A candidate's score is its share of the chart's total, multiplied by the squared
number of the artist's tracks that the curator has added, which down-weights rarely added artists. The
catalog-wide chart is both the cold-start fallback and the evaluation baseline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    log2,
    sequence,
)

from trackmart.catalog import CHART_LENGTH
from trackmart.functions.lists import first_piece
from trackmart.operators.joins import skew_join
from trackmart.operators.ranking import row_numbers, top_per_group
from trackmart.schemas import ENTRY_KEY
from trackmart.sources.scratch import materialize

MIN_TRACKS_TO_HOLD_OUT = 5

_PAIR_KEY = ["added_by", "track_uri"]
# Sentinel ID for the catalog-wide chart. Artist charts are identified by a hash of the artist URI.
_CATALOG_CHART_ID = 0


def split_interactions(tracks: DataFrame) -> DataFrame:
    """Return the distinct curator-track interactions with the lead artist's `chart` ID.

    The latest interaction of each curator with at least `MIN_TRACKS_TO_HOLD_OUT` tracks is flagged `held_out`.
    """
    interactions = (
        tracks.dropna(subset=ENTRY_KEY)
        .withColumn("lead", first_piece("artist_uri"))
        .groupBy(*_PAIR_KEY)
        .agg(
            expr("min(added_at) AS since"),
            expr("min(xxhash64(lead)) FILTER (WHERE lead != '') AS chart"),
        )
    )
    curator_stats = interactions.groupBy("added_by").agg(
        expr("count(*) AS tracks"),
        expr("max_by(track_uri, struct(since, track_uri)) AS newest"),
    )
    return skew_join(interactions, curator_stats, ["added_by"]).selectExpr(
        *_PAIR_KEY,
        "chart",
        f"tracks >= {MIN_TRACKS_TO_HOLD_OUT} AND track_uri = newest AS held_out",
    )


def generate_candidates(interactions: DataFrame) -> DataFrame:
    """Return two ranked lists of unseen tracks per curator: from their artists and from the catalog (`is_baseline`).

    Uses only the training rows of the materialized `split_interactions` output. Only a curator's own tracks
    are filtered out, so each chart can safely be pruned to their track count in it plus `CHART_LENGTH`.
    """
    training = interactions.filter("NOT held_out")
    max_rank = col("owned") + CHART_LENGTH
    affinities = _count_curator_tracks_by_chart(training).withColumn(
        "band", explode(sequence(lit(0), _rank_bucket(max_rank)))
    )
    candidates = (
        skew_join(
            affinities,
            _build_charts(training).withColumn("band", _rank_bucket(col("rank"))),
            ["chart", "band"],
        )
        .filter(col("rank") <= max_rank)
        .selectExpr(
            *_PAIR_KEY,
            f"chart = {_CATALOG_CHART_ID} AS is_baseline",
            "pow(owned, 2) * curators / total AS score",
        )
        .join(training, _PAIR_KEY, "left_anti")
    )
    return top_per_group(
        candidates,
        ["added_by", "is_baseline"],
        [desc("score"), "track_uri"],
        CHART_LENGTH,
        "place",
    )


def rank_recommendations(candidates: DataFrame) -> DataFrame:
    """Merge each curator's candidate lists into one ranked by `list_position`, with artist-based candidates first."""
    deduplicated = candidates.groupBy(*_PAIR_KEY).agg(
        expr(f"min(place + IF(is_baseline, {CHART_LENGTH}, 0)) AS place")
    )
    top_tracks = top_per_group(
        deduplicated, ["added_by"], ["place"], CHART_LENGTH, "list_position"
    )
    return top_tracks.select("added_by", "list_position", "track_uri")


def quality(
    interactions: DataFrame, candidates: DataFrame, recommended: DataFrame
) -> DataFrame:
    """Compute the held-out hit rate of the recommendations and of the catalog-wide baseline."""
    return (
        interactions.filter("held_out")
        .join(recommended, _PAIR_KEY, "left")
        .join(candidates.filter("is_baseline"), _PAIR_KEY, "left")
        .selectExpr(
            "count(*) AS held_out_pairs",
            "try_divide(count(list_position), count(*)) AS hit_rate",
            "try_divide(count(place), count(*)) AS baseline_hit_rate",
        )
    )


def _build_charts(training: DataFrame) -> DataFrame:
    curator_counts = training.groupBy("track_uri").agg(
        expr("count(*) AS curators"), expr("min(chart) AS chart")
    )
    entries = _add_catalog_chart_rows(materialize(curator_counts))
    totals = entries.groupBy("chart").agg(F.sum("curators").alias("total"))
    ranked = row_numbers(entries, ["chart"], [desc("curators"), "track_uri"], "rank")
    return skew_join(ranked, totals, ["chart"])


def _count_curator_tracks_by_chart(training: DataFrame) -> DataFrame:
    """Count each curator's tracks (`owned`) in the catalog-wide chart and in each of their artists' charts."""
    return (
        _add_catalog_chart_rows(training)
        .groupBy("added_by", "chart")
        .agg(count("*").alias("owned"))
    )


def _rank_bucket(rank: Column) -> Column:
    """Bucket ranks on a log2 scale, so a few rows cover any rank range and the join is spread across tasks."""
    return ceil(log2(greatest(rank / (2 * CHART_LENGTH), lit(1))))


def _add_catalog_chart_rows(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "chart", expr(f"explode(array(chart, {_CATALOG_CHART_ID}))")
    ).filter("chart IS NOT NULL")
