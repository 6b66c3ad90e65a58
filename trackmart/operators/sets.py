"""Set equality and similarity over distinct (`set_id`, `item`) rows, without collecting any set in one place."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, md5

from trackmart.operators.joins import skew_join
from trackmart.operators.pairs import tiled_join
from trackmart.sources.scratch import materialize


def group_identical_sets(members: DataFrame) -> DataFrame:
    """Return each `set_id` with its `size` and `original`, the smallest ID among sets with the same items.

    Sets are compared by size and an order-independent 120-bit fingerprint.
    """
    fingerprint_columns = ["size", "first_half", "second_half"]
    fingerprints = (
        members.withColumn("digest", md5("item"))
        .groupBy("set_id")
        .agg(
            expr("count(*) AS size"),
            expr("bit_xor(bigint(conv(left(digest, 15), 16, 10))) AS first_half"),
            expr("bit_xor(bigint(conv(right(digest, 15), 16, 10))) AS second_half"),
        )
    )
    canonical_ids = fingerprints.groupBy(*fingerprint_columns).agg(
        F.min("set_id").alias("original")
    )
    return skew_join(fingerprints, canonical_ids, fingerprint_columns).select(
        "set_id", "size", "original"
    )


def set_similarity_join(
    members: DataFrame, threshold: Fraction, larger_than: int = 0
) -> DataFrame:
    """Return all unique pairs of sets whose exact Jaccard similarity is at least `threshold`.

    The output columns are `large_id`, `large_size`, `small_id`, `small_size` and `shared`. Only pairs
    whose larger set has more than `larger_than` items are returned.

    Uses prefix and positional filtering (Xiao et al., 2008). With items ordered by ascending frequency,
    both sets must have enough items from their first shared item onward to reach the threshold. Candidate
    pairs therefore come only from rarer items, and an item found in half of all sets generates very few.
    """
    num = threshold.numerator
    denom = threshold.denominator
    prefixes = materialize(
        _with_suffix_sizes(members).filter(
            f"frequency > 1 AND {denom} * remaining >= {num} * size"
        )
    )
    large_prefixes = prefixes.filter(f"size > {larger_than}").selectExpr(
        "item",
        "set_id AS large_id",
        "size AS large_size",
        "remaining AS large_remaining",
    )
    small_prefixes = prefixes.filter(
        f"{denom + num} * remaining >= {2 * num} * size"
    ).selectExpr(
        "item",
        "set_id AS small_id",
        "size AS small_size",
        "remaining AS small_remaining",
    )

    def meets_threshold(overlap_expr: str) -> str:
        return f"{denom + num} * {overlap_expr} >= {num} * (large_size + small_size)"

    pair_columns = ["large_id", "large_size", "small_id", "small_size"]
    candidates = (
        tiled_join(large_prefixes, small_prefixes, ["item"])
        .filter(
            "large_size > small_size OR (large_size = small_size AND large_id > small_id)"
        )
        .filter(meets_threshold("least(large_remaining, small_remaining)"))
        .select(*pair_columns)
        .distinct()
    )
    small_items = skew_join(
        candidates, members.selectExpr("set_id AS small_id", "item"), ["small_id"]
    )
    large_items = members.selectExpr("set_id AS large_id", "item")
    shared_items = skew_join(
        small_items, large_items, ["large_id", "item"], "left_semi"
    )
    return (
        shared_items.groupBy(*pair_columns)
        .agg(count("*").alias("shared"))
        .filter(meets_threshold("shared"))
    )


def _with_suffix_sizes(members: DataFrame) -> DataFrame:
    """Add item `frequency`, set `size` and `remaining`, the count of the set's items that are at least as frequent."""
    frequencies = members.groupBy("item").agg(count("*").alias("frequency"))
    with_frequency = skew_join(members, frequencies, ["item"])
    set_window = Window.partitionBy("set_id")
    suffix_sizes = (
        with_frequency.groupBy("set_id", "frequency")
        .count()
        .select(
            "set_id",
            "frequency",
            F.sum("count").over(set_window).alias("size"),
            F.sum("count")
            .over(set_window.orderBy(desc("frequency")))
            .alias("remaining"),
        )
    )
    return skew_join(with_frequency, suffix_sizes, ["set_id", "frequency"])
