"""Hashed term features for text quality scoring: words, character shapes and repetition patterns.

Word features alone cannot separate junk text from the prose it was generated from.
"""

import unicodedata

import numpy as np
from xxhash import xxh3_64_intdigest

_WORD_BITS, _SHAPE_BITS = 9, 8
_REPEAT_DISTANCES = (1, 2, 3)
# Size and offset of each feature family in the term vector.
FAMILY_SIZES = (2**_WORD_BITS, 2**_SHAPE_BITS, 2 ** (len(_REPEAT_DISTANCES) + 1))
FAMILY_OFFSETS = np.cumsum((0, *FAMILY_SIZES[:-1]))
NUM_TERMS = sum(FAMILY_SIZES)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def character_classes() -> np.ndarray:
    """Build a character class lookup table for the Basic Multilingual Plane.

    Code points are grouped by Unicode category, but each non-alphanumeric ASCII character has its own class.
    """
    category_ids: dict[str, int] = {}
    char_classes = [
        128
        + category_ids.setdefault(unicodedata.category(chr(code)), len(category_ids))
        for code in range(2**16)
    ]
    char_classes[:128] = [
        char_classes[code] if chr(code).isalnum() else code for code in range(128)
    ]
    return np.array(char_classes, np.uint8)


def term_counts(texts: list[str | None], char_classes: np.ndarray) -> np.ndarray:
    """Return one row of hashed term counts per text. Null or empty texts produce all zeros."""
    counts = np.zeros((len(texts), NUM_TERMS), np.float32)
    for row, text in zip(counts, texts):
        if text:
            word_hashes = np.fromiter(
                map(xxh3_64_intdigest, text.encode().split()), np.uint64
            )
            families = (
                word_hashes >> np.uint64(64 - _WORD_BITS),
                _shape_features(text, char_classes),
                _repetition_features(word_hashes),
            )
            for terms, offset, size in zip(families, FAMILY_OFFSETS, FAMILY_SIZES):
                row[offset : offset + size] = np.bincount(
                    terms.view(np.int64), minlength=size
                )
    return counts


def _shape_features(text: str, char_classes: np.ndarray) -> np.ndarray:
    """Hash character class trigrams after collapsing consecutive characters of the same class."""
    sequence = char_classes.take(
        np.frombuffer(f"\n{text}\n".encode("utf-32-le"), np.int32), mode="clip"
    )
    runs = sequence[np.flatnonzero(np.diff(sequence, prepend=np.uint8(0)))].astype(
        np.uint64
    )
    return _hash_trigrams(runs) >> np.uint64(64 - _SHAPE_BITS)


def _repetition_features(word_hashes: np.ndarray) -> np.ndarray:
    """Return a bitmask per word marking which recent words it repeats and whether it ends a repeated trigram."""
    flags = np.zeros(len(word_hashes), np.int64)
    trigrams = _hash_trigrams(word_hashes)
    flags[2:] = 1
    flags[2 + np.unique(trigrams, return_index=True)[1]] = 0
    for bit, distance in enumerate(_REPEAT_DISTANCES, 1):
        flags[distance:] |= (word_hashes[distance:] == word_hashes[:-distance]) << bit
    return flags


def _hash_trigrams(values: np.ndarray) -> np.ndarray:
    return (
        (values[:-2] * _HASH_MULTIPLIER + values[1:-1]) * _HASH_MULTIPLIER + values[2:]
    ) * _HASH_MULTIPLIER
