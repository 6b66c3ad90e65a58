"""Word shingling, MinHash half keys, and exact Jaccard verification within a candidate block."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_SHINGLES = 4096


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of
    at least `percent` percent. Each text has `halves` half keys of `half_hashes` minhashes each, and each pair
    of half keys forms the key of one LSH table. The defaults give 276 tables of 8 minhashes from only 96 minhashes.
    """

    shingle_words: int = 5
    percent: int = 80
    halves: int = 24
    half_hashes: int = 4
    seed: int = 0

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity share fewer than two half keys (no LSH key)."""
        match_prob = similarity**self.half_hashes
        return (1 - match_prob) ** self.halves + self.halves * match_prob * (
            1 - match_prob
        ) ** (self.halves - 1)


class MinHashSketcher:
    """Computes a text's distinct shingle count, shingle set digest and half keys."""

    def __init__(self, config: MinHashConfig):
        self.rule = config
        random_values = np.random.default_rng(config.seed).integers(
            2**63, size=(2, config.halves * config.half_hashes, 1)
        )
        self._permutations, self._mixers = random_values.astype(np.uint64) * np.uint64(
            2
        ) + np.uint64(1)

    def __call__(self, text: bytes) -> tuple[int, bytes | None, np.ndarray | None]:
        shingles = shingle_hashes(text, self.rule.shingle_words)
        if not len(shingles):
            return 0, None, None
        chunks = (
            shingles[start : start + _CHUNK_SHINGLES]
            for start in range(0, len(shingles), _CHUNK_SHINGLES)
        )
        minhashes = np.min(
            [
                (self._permutations * chunk).min(axis=1, keepdims=True)
                for chunk in chunks
            ],
            axis=0,
        )
        half_keys = (minhashes * self._mixers).reshape(self.rule.halves, -1).sum(axis=1)
        return len(shingles), xxh3_128_digest(shingles), half_keys.view(np.int64)


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, _tokenize(text)), np.uint64)
    if not len(word_hashes):
        return word_hashes
    width = min(shingle_words, len(word_hashes))
    shingles = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        shingles += word_hashes[offset : offset + len(shingles)]
        shingles ^= shingles >> np.uint64(29)
        shingles *= _HASH_MULTIPLIER
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def find_verified_edges(
    texts: Sequence[bytes],
    half_keys: np.ndarray,
    component_ids: np.ndarray,
    config: MinHashConfig,
) -> Iterator[tuple[int, int]]:
    """Return (larger id, smaller id) edges that connect the same components as all near-duplicate pairs would.

    Full shingle sets are compared only for texts that share an LSH key and are not already connected, so a
    cluster of near-duplicates needs about one comparison per text.
    """
    bitsets = _shingle_bitsets(texts, config.shingle_words)
    sizes = [bitset.bit_count() for bitset in bitsets]
    merged_ids = component_ids.copy()
    for row in range(1, len(texts)):
        unconnected = np.flatnonzero(merged_ids[:row] != merged_ids[row])
        for candidate in unconnected[
            (half_keys[unconnected] == half_keys[row]).sum(axis=1) >= 2
        ].tolist():
            if merged_ids[candidate] == merged_ids[row]:
                continue
            overlap = (bitsets[row] & bitsets[candidate]).bit_count()
            if 100 * overlap >= config.percent * (
                sizes[row] + sizes[candidate] - overlap
            ):
                low, high = sorted((merged_ids[row], merged_ids[candidate]))
                merged_ids[merged_ids == high] = low
    return (
        (high, low)
        for high, low in set(zip(component_ids.tolist(), merged_ids.tolist()))
        if high != low
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.lower().split()


def _shingle_bitsets(texts: Sequence[bytes], shingle_words: int) -> list[int]:
    """Encode each text's shingles as an integer bitset, assigning bits by exact words rather than by hash."""
    vocabulary: dict[tuple[bytes, ...], int] = {}
    bitsets = []
    for words in map(_tokenize, texts):
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        shingle_ids = [
            vocabulary.setdefault(shingle, len(vocabulary)) for shingle in shingles
        ]
        bits = np.zeros(len(vocabulary), bool)
        bits[shingle_ids] = True
        bitsets.append(
            int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
        )
    return bitsets
