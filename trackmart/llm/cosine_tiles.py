"""All-pairs cosine similarity search between two tiles of vectors, pruning most pairs after a few dimensions."""

from collections.abc import Iterator

import numpy as np

_BLOCK_ROWS = 512
_NUM_STAGES = 8
# Bounds are relaxed by more than the rotation's rounding error, so pruning never drops a true match.
COSINE_TOLERANCE = 1e-9
# Above this fraction of remaining candidates, a dense matrix product is cheaper than per-pair dot products.
_DENSITY_THRESHOLD = 0.02


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero finite vectors. Scaling by a power of two first avoids overflow without rounding."""
    scaled = _rescale_rows(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def find_similar_pairs(
    left: np.ndarray,
    right: np.ndarray | None,
    rotation: np.ndarray | None,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (left, right) row indices whose cosine similarity is at least `threshold`.

    If `right` is None, search for pairs within `left`. `rotation` is an orthogonal matrix whose columns
    are the principal axes, in order of decreasing variance.
    """
    left_blocks = _build_blocks(left, rotation)
    right_blocks = left_blocks if right is None else _build_blocks(right, rotation)
    for left_start, left_block in left_blocks.items():
        for right_start, right_block in right_blocks.items():
            if right is None and right_start < left_start:
                continue
            rows, columns, similarities = _find_products_above_threshold(
                left_block, right_block, threshold - COSINE_TOLERANCE
            )
            rows = rows + left_start
            columns = columns + right_start
            is_match = similarities >= threshold + COSINE_TOLERANCE
            borderline = np.flatnonzero(~is_match)
            for start in range(0, len(borderline), _BLOCK_ROWS):
                batch = borderline[start : start + _BLOCK_ROWS]
                is_match[batch] = (
                    _cosine_similarities(
                        left[rows[batch]],
                        (left if right is None else right)[columns[batch]],
                    )
                    >= threshold
                )
            if right is None:
                is_match &= rows < columns
            yield rows[is_match], columns[is_match]


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each row pair in place (union-find). `roots` maps each row to its component's smallest row."""
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((compressed := roots[roots]) != roots).any():
            roots[:] = compressed


def _build_blocks(
    vectors: np.ndarray, rotation: np.ndarray | None
) -> dict[int, list[tuple[np.ndarray, np.ndarray]]]:
    """Split vectors into row blocks that hold, per stage, its coordinates and the norm of the remaining dimensions."""
    rotated = (
        normalize_rows(vectors)
        if rotation is None
        else normalize_rows(vectors) @ rotation
    )
    stage_coords = np.array_split(rotated, min(_NUM_STAGES, rotated.shape[1]), axis=1)
    squared_norms = np.array(
        [(coords**2).sum(axis=1) for coords in stage_coords] + [np.zeros(len(rotated))]
    )
    suffix_norms = np.sqrt(np.cumsum(squared_norms[:0:-1], axis=0)[::-1])
    return {
        start: [
            (
                np.ascontiguousarray(coords[start : start + _BLOCK_ROWS]),
                norms[start : start + _BLOCK_ROWS],
            )
            for coords, norms in zip(stage_coords, suffix_norms)
        ]
        for start in range(0, len(rotated), _BLOCK_ROWS)
    }


def _find_products_above_threshold(
    left: list, right: list, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices and dot products of the pairs whose dot product is at least `threshold`.

    By Cauchy-Schwarz, the remaining dimensions add at most the product of the suffix norms, so a pair
    is pruned as soon as its upper bound falls below the threshold.
    """
    stages = zip(left, right)
    products = 0.0
    for (left_coords, left_suffix_norms), (right_coords, right_suffix_norms) in stages:
        products += left_coords @ right_coords.T
        is_candidate = (
            products + np.outer(left_suffix_norms, right_suffix_norms) >= threshold
        )
        if np.count_nonzero(is_candidate) < _DENSITY_THRESHOLD * is_candidate.size:
            break
    rows, columns = is_candidate.nonzero()
    products = products[rows, columns]
    for (left_coords, left_suffix_norms), (right_coords, right_suffix_norms) in stages:
        if not len(rows):
            break
        products += np.einsum("ij,ij->i", left_coords[rows], right_coords[columns])
        is_candidate = (
            products + left_suffix_norms[rows] * right_suffix_norms[columns]
            >= threshold
        )
        rows = rows[is_candidate]
        columns = columns[is_candidate]
        products = products[is_candidate]
    return rows, columns, products


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity on the unrotated vectors, for pairs within rounding error of the threshold."""
    left = _rescale_rows(left)
    right = _rescale_rows(right)
    return (left * right).sum(axis=1) / np.sqrt(
        (left * left).sum(axis=1) * (right * right).sum(axis=1)
    )


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64, copy=False)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
