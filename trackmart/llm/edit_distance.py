"""Bounded edit distance as a column expression, using Myers' bit vectors on a diagonal band (Hyyrö, 2003)."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    get,
    getbit,
    greatest,
    least,
    lit,
    log2,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
)

from trackmart.llm.frames import bind_once

# The band plus one carry bit must fit in a signed 64-bit integer.
MAX_EDITS = 30


def edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, capped at `max_edits` + 1, or null if either input is null."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}")

    def compute_distance(texts: Column) -> Column:
        characters = _transform_pair(
            texts, lambda text: F.slice(split(text, ""), 1, F.length(text))
        )
        return bind_once(
            characters,
            lambda pair: _banded_distance(pair["left"], pair["right"], max_edits),
        )

    pair = struct(left.alias("left"), right.alias("right"))
    distance = bind_once(
        bind_once(_strip_common_affix(pair, F.left, F.right), _strip_common_suffix),
        compute_distance,
    )
    length_diff = F.abs(F.length(left) - F.length(right))
    return when(length_diff > max_edits, max_edits + 1).when(
        length_diff <= max_edits, distance
    )


def _transform_pair(pair: Column, func: Callable[[Column], Column]) -> Column:
    return struct(func(pair["left"]).alias("left"), func(pair["right"]).alias("right"))


def _strip_common_suffix(pair: Column) -> Column:
    return _strip_common_affix(pair, F.right, F.left)


def _strip_common_affix(
    pair: Column, take_affix: Callable[..., Column], take_rest: Callable[..., Column]
) -> Column:
    """Strip the common prefix or suffix, found by binary search. This does not change the edit distance."""
    min_length = least(F.length(pair["left"]), F.length(pair["right"]))

    def extend_affix(length: Column, power: Column) -> Column:
        candidate = least(length + F.pow(2, power), min_length).cast("int")
        return when(
            take_affix(pair["left"], candidate) == take_affix(pair["right"], candidate),
            candidate,
        ).otherwise(length)

    affix_length = aggregate(
        sequence(log2(min_length + 1).cast("int"), lit(0)), lit(0), extend_affix
    )
    return bind_once(
        affix_length,
        lambda length: _transform_pair(
            pair, lambda text: take_rest(text, F.length(text) - length)
        ),
    )


def _banded_distance(rows: Column, columns: Column, max_edits: int) -> Column:
    """Compute the banded edit distance column by column. Bit k represents the row k - `max_edits` below the diagonal.

    The `rises` and `falls` fields are Myers' VP and VN vectors: cells one more or one less than the cell above.
    The distance is tracked along the diagonal ending in the last cell, where it never decreases, allowing early exit.
    """
    band_mask = 2 ** (2 * max_edits + 1) - 1
    length_diff = size(rows) - size(columns)

    def make_state(vp: Column, vn: Column, distance: Column) -> Column:
        return struct(
            vp.cast("long").alias("rises"),
            vn.cast("long").alias("falls"),
            distance.alias("edits"),
        )

    def bitwise_nor(a: Column, b: Column) -> Column:
        return a.bitwiseOR(b).bitwiseXOR(band_mask)

    def process_column(state: Column, index: Column) -> Column:
        vp, vn = state["rises"], state["falls"]

        def find_zero_diagonal_deltas(match_mask: Column) -> Column:
            carry_bits = (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)
            return carry_bits.bitwiseOR(match_mask).bitwiseOR(vn).bitwiseAND(band_mask)

        def advance_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_nor(d0, vp))
            hn = d0.bitwiseAND(vp)
            shifted_d0 = shiftright(d0, 1)
            edits = state["edits"] + 1 - getbit(d0, length_diff + max_edits)
            return make_state(
                hn.bitwiseOR(bitwise_nor(shifted_d0, hp)),
                shifted_d0.bitwiseAND(hp),
                edits,
            )

        match_bits = [
            when(
                get(rows, index + (bit - max_edits)) == get(columns, index),
                lit(2**bit).cast("long"),
            ).otherwise(0)
            for bit in range(2 * max_edits + 1)
        ]
        match_mask = reduce(lambda acc, x: acc.bitwiseOR(x), match_bits)
        return when(state["edits"] > max_edits, state).otherwise(
            bind_once(bind_once(match_mask, find_zero_diagonal_deltas), advance_state)
        )

    initial_state = make_state(
        lit(band_mask >> max_edits << max_edits), lit(0), greatest(length_diff, lit(0))
    )
    return aggregate(
        transform(columns, lambda _, index: index), initial_state, process_column
    )["edits"]
