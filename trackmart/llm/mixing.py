"""Weighted source mixing with Pareto order sampling (Rosén, 1997), using only DataFrame functions.

Each source contributes as many full copies of its documents as fit within its target. The remaining words come
from a fixed-size sample: documents are ranked by the ratio of random odds to inclusion odds and selected in rank
order. No source is fully sorted and no text is shuffled for sampling: the plan has one row per source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    get,
    least,
    lit,
    octet_length,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from trackmart.llm.frames import annotate, prepare_lookup_table
from trackmart.operators.joins import skew_join
from trackmart.operators.ranking import row_numbers
from trackmart.sources.scratch import materialize, scratch_scope

_HASH_RANGE = 2**52


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    `weights` are assigned round-robin to sources in code point order, nulls last. The total word budget is `budget`
    times the corpus word count, and each source is capped at `max_copies` times its own word count. A document's
    sampling probability is proportional to its size raised to `length_bias`; 0 gives uniform sampling.
    """

    weights: Sequence[float] = (3, 1, 2)
    budget: float = 1.5
    max_copies: int = 2
    length_bias: float = 0.5
    seed: int = 0


def mix_sources(
    docs: DataFrame, config: MixConfig = MixConfig(), weights: DataFrame | None = None
) -> DataFrame:
    """Add each document's word count (`size`), its `source_size` and `target`, and the number of `copies` to emit.

    The sample size is fixed in words, so a source misses its target by at most half a document. `weights`
    (source, weight) overrides the round-robin weights; sources missing from it get no copies.

    Null is treated as a regular source. A text with no words has size 0 and no copies. The random draw is a hash
    of id and text, so results are deterministic, ids may be null, and duplicate rows are sampled together.
    """
    with_size = docs.withColumn(
        "size", expr(r"bigint(coalesce(regexp_count(text, '[^ \\t-\\r]+'), 0))")
    )
    draw = (
        pmod(xxhash64(lit(config.seed), "doc_id", "text"), lit(_HASH_RANGE)) + 0.5
    ) / _HASH_RANGE
    with scratch_scope(keep_last=True):
        draws = materialize(with_size.select("source", "size", draw.alias("draw")))
        plan = prepare_lookup_table(
            _with_cutoffs(_compute_quotas(draws, config, weights), draws, config),
            octet_length("source"),
        )

    def build_mix_columns(quota: Column) -> dict[str, Column]:
        is_sampled = coalesce(
            _sampling_rank(draw, quota["scale"], config) <= quota["cutoff"], lit(False)
        )
        copies = when(
            col("size") > 0, quota["whole"] + is_sampled.cast("int")
        ).otherwise(0)
        return {
            "source_size": quota["source_size"],
            "target": quota["target"],
            "copies": copies,
        }

    return annotate(with_size, plan, {"source": col("source")}, build_mix_columns)


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row of the `mix_sources` output `copies` times, adding a 1-based `copy` index."""
    return mixed_docs.filter("copies > 0").withColumn(
        "copy", expr("explode(sequence(1, copies))")
    )


def _sampling_rank(draw: Column, scale: Column, config: MixConfig) -> Column:
    """Return the ratio of random odds to inclusion odds, mapped monotonically onto [0, 1].

    A document with inclusion probability 1 has rank 0.
    """
    inclusion_prob = least(scale * F.pow("size", config.length_bias), lit(1.0))
    numerator = draw * (1 - inclusion_prob)
    return numerator / (numerator + (1 - draw) * inclusion_prob)


def _compute_quotas(
    draws: DataFrame, config: MixConfig, weights: DataFrame | None
) -> DataFrame:
    """Compute each source's `target`, full copy count (`whole`), words to sample (`rest`) and probability `scale`."""
    sources = draws.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        ceil(sqrt(count("*"))).alias("bins"),
        # Sum integers so the result is deterministic regardless of aggregation order.
        F.sum(ceil(F.pow("size", 1 + config.length_bias))).alias("mass"),
    )
    if weights is None:
        sources = _with_round_robin_weights(sources, config.weights)
    else:
        explicit_weights = weights.groupBy("source").agg(
            F.max("weight").cast("double").alias("weight")
        )
        sources = skew_join(sources, explicit_weights, ["source"], "left").fillna(
            {"weight": 0}
        )
    sources = materialize(
        sources.withColumn("cap", col("source_size") * config.max_copies)
    )
    target = least(
        col("weight") * _solve_words_per_weight(sources, config.budget),
        col("cap").cast("double"),
    )
    quotas = (
        sources.withColumn("target", target)
        .withColumn(
            "whole", expr("int(coalesce(floor(try_divide(target, source_size)), 0))")
        )
        .withColumn("rest", expr("target - whole * source_size"))
        .withColumn("scale", expr("coalesce(try_divide(rest, mass), 0)"))
    )
    return prepare_lookup_table(
        quotas.drop("mass", "weight", "cap"), octet_length("source")
    )


def _with_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign `weights` round-robin to the sorted sources.

    Source cardinality can be high (one per host), so rows are numbered by range partition instead of in one task.
    """
    numbered = row_numbers(sources, [], [col("source").asc_nulls_last()], "number")
    index = ((col("number") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", get(lit([float(weight) for weight in weights]), index)
    ).drop("number")


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the words per unit of weight at which uncapped sources fill the budget left by capped sources.

    Uses water-filling: each iteration caps the sources that reach their limit at the current rate, which can
    only increase the rate.
    """
    rate = 0.0
    while True:
        is_capped = (col("weight") > 0) & (col("cap") <= col("weight") * rate)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("cap"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_rate = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def _with_cutoffs(quotas: DataFrame, draws: DataFrame, config: MixConfig) -> DataFrame:
    """Add `cutoff`, the maximum rank to sample, to each quota. It is null if nothing is sampled.

    A histogram with about sqrt(n) bins locates the bin where a source reaches its quota, and only that bin is sorted.
    """
    ranked = (
        skew_join(draws.filter("size > 0"), quotas.filter("rest > 0"), ["source"])
        .withColumn("rank", _sampling_rank(col("draw"), col("scale"), config))
        .withColumn("bin", ceil(col("rank") * col("bins")))
    )
    preceding_bins = (
        Window.partitionBy("source")
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cutoff_bins = (
        ranked.groupBy("source", "rest", "bin")
        .agg(F.sum("size").alias("words"), F.max("rank").alias("top"))
        .withColumn(
            "room", col("rest") - coalesce(F.sum("words").over(preceding_bins), lit(0))
        )
        .withColumn("reached", F.max("top").over(preceding_bins))
        .filter("room > 0 AND room <= words")
        .select("source", "bin", "room", "reached")
    )
    cutoffs = (
        skew_join(
            ranked,
            prepare_lookup_table(cutoff_bins, octet_length("source")),
            ["source", "bin"],
        )
        .groupBy("source", "room", "reached", "rank")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "middle",
            expr("sum(words) OVER (PARTITION BY source ORDER BY rank) - words / 2"),
        )
        .groupBy("source")
        .agg(expr("max(IF(middle <= room, rank, reached)) AS cutoff"))
    )
    return skew_join(quotas, cutoffs, ["source"], "left")
