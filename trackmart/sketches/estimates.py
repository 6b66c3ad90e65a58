"""Approximate distinct counts, quantiles and heavy hitters. Only summaries are shuffled, never raw rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    struct,
    substring_index,
)

from trackmart.functions.lists import distinct_pieces
from trackmart.functions.numbers import finite_or_null
from trackmart.functions.times import utc_date
from trackmart.operators.rows import explode_comma_list

# 2^14 HyperLogLog buckets use 8 KB and have a standard error of 0.8%, so a 5% error is six standard deviations.
HLL_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# An artist is a heavy hitter with at least 1 / HEAVY_HITTER_DIVISOR of all occurrences.
HEAVY_HITTER_DIVISOR = 500


def estimate_genre_reach(tracks: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct track, album and curator counts per genre."""
    return (
        _explode_distinct_genres(tracks)
        .groupBy("genre")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_estimate(_distinct_sketch("track_uri")).alias("approx_tracks"),
            hll_sketch_estimate(_distinct_sketch("album_uri")).alias("approx_albums"),
            hll_sketch_estimate(_distinct_sketch("added_by")).alias("approx_curators"),
        )
    )


def estimate_duration_quantiles(tracks: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of duration over each genre's rows."""
    quantiles = percentile_approx("duration_min", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        _explode_distinct_genres(
            tracks.filter(finite_or_null(col("duration_min")).isNotNull())
        )
        .groupBy("genre")
        .agg(count("*").alias("row_count"), quantiles.alias("minutes"))
        .selectExpr(
            "genre",
            "row_count",
            "minutes[0] AS p10_minutes",
            "minutes[1] AS p50_minutes",
            "minutes[2] AS p90_minutes",
        )
    )


def monthly_sketches(tracks: DataFrame) -> DataFrame:
    """Return the row count and HLL sketches of tracks and curators per `added_at` month, e.g. '2024-03'."""
    month = substring_index(utc_date("added_at").cast("string"), "-", 2)
    return (
        tracks.filter("added_at IS NOT NULL")
        .groupBy(month.alias("month"))
        .agg(
            count("*").alias("row_count"),
            _distinct_sketch("track_uri").alias("tracks"),
            _distinct_sketch("added_by").alias("curators"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the output of `monthly_sketches` into estimates per month, per year and overall ('all')."""
    return (
        sketches.withColumn(
            "period",
            expr("explode(array(month, substring_index(month, '-', 1), 'all'))"),
        )
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("tracks")).alias("approx_tracks"),
            hll_sketch_estimate(hll_union_agg("curators")).alias("approx_curators"),
        )
    )


def find_heavy_hitter_artists(tracks: DataFrame) -> DataFrame:
    """Return the artists who account for at least 1 / `HEAVY_HITTER_DIVISOR` of all credits.

    A Misra-Gries summary with 2 * `HEAVY_HITTER_DIVISOR` counters has no false negatives and keeps the candidate
    set small enough to broadcast. A second pass counts each candidate and puts all other artists in one group.
    """
    names = (
        explode_comma_list(tracks, "artist_names", "name")
        .select("name")
        .filter("name != ''")
    )
    summary = names.freqItems(["name"], support=1 / (2 * HEAVY_HITTER_DIVISOR))
    candidates = summary.select(explode("name_freqItems").alias("artist_name"))
    counts = (
        names.join(broadcast(candidates), expr("name = artist_name"), "left")
        .groupBy("artist_name")
        .agg(count("*").alias("approx_occurrences"))
    )
    return (
        counts.agg(
            collect_list(struct("artist_name", "approx_occurrences")).alias(
                "candidates"
            ),
            F.sum("approx_occurrences").alias("total_occurrences"),
        )
        .select(inline("candidates"), "total_occurrences")
        .filter(
            f"artist_name IS NOT NULL AND approx_occurrences * {HEAVY_HITTER_DIVISOR} >= total_occurrences"
        )
    )


def _explode_distinct_genres(tracks: DataFrame) -> DataFrame:
    return tracks.withColumn("genre", explode(distinct_pieces("artist_genres")))


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of the non-null values, hashing them first because the sketch ignores empty strings."""
    return hll_sketch_agg(
        expr(f"IF({column} IS NULL, NULL, xxhash64({column}))"), HLL_BITS
    )
