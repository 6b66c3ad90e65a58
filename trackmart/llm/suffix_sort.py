"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), limited to a fixed prefix length.

Multikey quicksort orders the suffixes up to a shallow depth. Groups that are still tied have long common
prefixes, which quicksort handles inefficiently, so each is sorted with a blind trie. Both phases are vectorized
across all unresolved groups.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WORD_BYTES = 8
SHALLOW_DEPTH = 16


def sort_suffixes(
    text: np.ndarray,
    suffixes: np.ndarray,
    is_group_start: np.ndarray,
    length: int,
    shallow_depth: int = SHALLOW_DEPTH,
) -> None:
    """Sort `suffixes` (byte offsets into `text`) in place by their first `length` bytes, within each bucket.

    On entry, `is_group_start` marks the first suffix of each bucket. On return, it marks every suffix that differs
    from its predecessor within `length` bytes. Each suffix must be at least `length` bytes long.
    """
    shallow_depth = min(shallow_depth, length) // WORD_BYTES * WORD_BYTES
    for depth in range(0, shallow_depth, WORD_BYTES):
        _quicksort_level(big_endian_words(text)[depth:], suffixes, is_group_start)
    if shallow_depth < length:
        _blind_trie_sort(
            sliding_window_view(text[shallow_depth:], length - shallow_depth),
            suffixes,
            is_group_start,
        )


def big_endian_words(text: np.ndarray) -> np.ndarray:
    """Return a view of the 8 bytes at each offset as a big-endian integer, preserving lexicographic order."""
    return np.ndarray(max(len(text) - WORD_BYTES + 1, 0), ">u8", text, strides=(1,))


def _unresolved_slots(slots: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    """Filter out slots in singleton groups. `slots` must contain only complete groups."""
    start_mask = is_group_start[slots]
    return slots[~(start_mask & np.roll(start_mask, -1))]


def _group_starts_and_sizes(
    slots: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's start index within `slots` and its size."""
    starts = np.flatnonzero(is_group_start[slots])
    return starts, np.diff(starts, append=len(slots))


def _quicksort_level(
    words: np.ndarray, suffixes: np.ndarray, is_group_start: np.ndarray
) -> None:
    """Sort each group by the current word using three-way quicksort, leaving ties for the next word."""
    slots = _unresolved_slots(np.arange(len(suffixes)), is_group_start)
    rng = np.random.default_rng(0)
    while len(slots):
        starts, sizes = _group_starts_and_sizes(slots, is_group_start)
        keys = words[suffixes[slots]].astype(np.uint64)
        pivot = np.repeat(keys[starts + rng.integers(2**31) % sizes], sizes)
        side = (keys >= pivot).astype(np.uint8) + (keys > pivot)
        is_split = np.repeat(np.logical_or.reduceat(side != 1, starts), sizes)
        slots = slots[is_split]
        side = _partition_by_branch(slots, side[is_split], suffixes, is_group_start)
        slots = _unresolved_slots(slots[side != 1], is_group_start)


def _blind_trie_sort(
    tails: np.ndarray, suffixes: np.ndarray, is_group_start: np.ndarray
) -> None:
    """Sort each group into the leaf order of its blind trie, built top-down.

    Each node has only a skip value, the depth at which its suffixes first differ, and branches on the byte at
    that depth. Skipped bytes do not affect the order. A node whose suffixes are all equal is a leaf.
    """
    slots = _unresolved_slots(np.arange(len(suffixes)), is_group_start)
    while len(slots):
        starts, sizes = _group_starts_and_sizes(slots, is_group_start)
        rows = tails[suffixes[slots]]
        differs = np.ones((len(rows), rows.shape[1] + 1), bool)
        np.not_equal(rows[1:], rows[:-1], out=differs[1:, :-1])
        common_prefix_lengths = differs.argmax(axis=1)
        common_prefix_lengths[starts] = rows.shape[1]
        skip = np.repeat(np.minimum.reduceat(common_prefix_lengths, starts), sizes)
        non_leaf = np.flatnonzero(skip < rows.shape[1])
        slots = slots[non_leaf]
        _partition_by_branch(
            slots, rows[non_leaf, skip[non_leaf]], suffixes, is_group_start
        )
        slots = _unresolved_slots(slots, is_group_start)


def _partition_by_branch(
    slots: np.ndarray,
    branch: np.ndarray,
    suffixes: np.ndarray,
    is_group_start: np.ndarray,
) -> np.ndarray:
    """Split each group into subgroups ordered by the one-byte `branch` key and return the reordered keys."""
    order = np.argsort(np.cumsum(is_group_start[slots]) << 8 | branch, kind="stable")
    suffixes[slots], branch = suffixes[slots[order]], branch[order]
    is_group_start[slots[1:]] |= branch[1:] != branch[:-1]
    return branch
