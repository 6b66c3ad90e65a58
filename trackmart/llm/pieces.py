"""Minimizer-based splitting of texts into overlapping pieces, so identical windows always share a bucket.

A *window* is any `width` consecutive bytes of a text. Its *anchor* is its 16-byte substring with the smallest
hash (a minimizer; Roberts et al., 2004), which depends only on the window's content. Adjacent windows usually
share an anchor and are shuffled as one *piece*, using a twelfth of the bytes that separate windows would need.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from trackmart.llm.suffix_sort import WORD_BYTES, sort_suffixes

ANCHOR_BYTES = 2 * WORD_BYTES
# Positions are packed into the low bits of the anchor hash, which limits the input size of `Pieces.cut`.
_POSITION_BITS = np.uint64(22)
CHUNK_BYTES = 2**17
_SORT_BATCH_PIECES = 2**14
# Minimum number of identical pieces for same-document duplicates to be worth handling separately.
_MIN_DUPLICATES = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Row indices into the `Pieces.facts` metadata matrix.
ROUTE, DOC_ID, VERSION, START, FIRST, LAST = range(6)


@dataclass(frozen=True)
class Pieces:
    """A batch of pieces stored as rows of a byte matrix, zero-padded to align all anchors in the same columns.

    `facts` holds per-piece metadata. A piece's windows start in columns FIRST to LAST, and its first window is at
    byte offset START in the text. Pieces that contain identical windows have the same routing key, ROUTE.
    """

    width: int
    rows: np.ndarray
    facts: np.ndarray

    @classmethod
    def cut(
        cls,
        texts: Sequence[bytes],
        origins: np.ndarray,
        width: int,
        hot_anchors: np.ndarray,
    ) -> "Pieces":
        """Split text chunks into pieces, given each chunk's (id, version, offset) in `origins`.

        The routing key is the anchor hash. To avoid skew, each window whose anchor is in `hot_anchors` (which must
        be sorted) becomes its own piece and is routed by the hash of all its bytes.
        """
        padding = width - ANCHOR_BYTES
        data = np.frombuffer(
            b"".join([bytes(padding), *texts, bytes(padding + WORD_BYTES)]), np.uint8
        )
        lengths = np.array([len(text) for text in texts])
        text_starts = padding + np.cumsum(lengths) - lengths
        minimizers = _window_minimizers(data, width)
        bounds = np.concatenate([text_starts, text_starts + lengths - width + 1])
        is_start = np.append(False, minimizers[1:] != minimizers[:-1])
        is_start[bounds] = True
        starts = np.flatnonzero(is_start)
        hashes = minimizers[starts] >> _POSITION_BITS
        is_hot = hot_anchors.searchsorted(hashes) < hot_anchors.searchsorted(
            hashes, side="right"
        )
        if is_hot.any():
            is_hot = np.pad(
                np.repeat(is_hot, np.diff(starts, append=len(minimizers))),
                (starts[0], 0),
            )
            starts = np.flatnonzero(is_start | is_hot)
            is_hot = is_hot[starts]
        counts = np.diff(starts, append=len(minimizers))
        text_idx = np.searchsorted(text_starts, starts, side="right") - 1
        in_bounds = (text_idx >= 0) & (
            starts + width <= (text_starts + lengths)[text_idx]
        )
        starts = starts[in_bounds]
        counts = counts[in_bounds]
        text_idx = text_idx[in_bounds]
        is_hot = is_hot[in_bounds]

        routing_keys, anchor_positions = np.divmod(
            minimizers[starts], np.uint64(1) << _POSITION_BITS
        )
        routing_keys[is_hot] = (
            _row_hashes(sliding_window_view(data, width)[starts[is_hot]])
            >> _POSITION_BITS
        )
        row_starts = anchor_positions.astype(np.int64) - padding
        first = starts - row_starts
        doc_id, version, offset = origins[text_idx].T
        start = offset + starts - text_starts[text_idx]
        metadata = np.array(
            [
                routing_keys.view(np.int64),
                doc_id,
                version,
                start,
                first,
                first + counts - 1,
            ]
        )
        rows = sliding_window_view(data, width + padding)[row_starts]
        rows *= _non_padding_mask(metadata, width)
        return cls(width, rows, metadata)

    @classmethod
    def joined(cls, parts: Sequence["Pieces"]) -> "Pieces":
        rows = [part.rows for part in parts]
        metadata = [part.facts for part in parts]
        return cls(
            parts[0].width, np.concatenate(rows), np.concatenate(metadata, axis=1)
        )

    def __getitem__(self, index: np.ndarray | slice) -> "Pieces":
        return Pieces(self.width, self.rows[index], self.facts[:, index])

    def spans(self) -> np.ndarray:
        """Return the span of each piece as a matrix with rows id, version, start and end."""
        _, doc_id, version, start, first, last = self.facts
        return np.array([doc_id, version, start, start + last - first + self.width])

    def copies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks of cross-document and same-document duplicate pieces.

        A cross-document duplicate equals a piece with a smaller document id, so all of its windows are duplicates.
        """
        hashes = _row_hashes(self.rows)
        order = np.argsort(hashes)
        group_starts = np.flatnonzero(_is_run_start(hashes[order]))
        sizes = np.diff(group_starts, append=len(order))
        ids = self.facts[DOC_ID, order]
        is_later = ids > np.repeat(np.minimum.reduceat(ids, group_starts), sizes)
        earliest = np.repeat(
            np.maximum.reduceat(np.where(is_later, -1, order), group_starts), sizes
        )
        candidates = np.flatnonzero(
            is_later
            | ((order != earliest) & np.repeat(sizes >= _MIN_DUPLICATES, sizes))
        )
        cross_doc, same_doc = np.zeros((2, len(order)), bool)
        for batch in np.split(
            candidates, range(_SORT_BATCH_PIECES, len(candidates), _SORT_BATCH_PIECES)
        ):
            copy = self[order[batch]]
            original = self[earliest[batch]]
            is_equal = (copy.rows == original.rows).all(axis=1) & (
                copy.facts == original.facts
            )[FIRST:].all(axis=0)
            cross_doc[order[batch]], same_doc[order[batch]] = (
                is_equal & is_later[batch],
                is_equal & ~is_later[batch],
            )
        return cross_doc, same_doc

    def anchors(self) -> np.ndarray:
        return _row_hashes(self.rows[:, self.width - ANCHOR_BYTES : self.width])

    def repeats(self) -> np.ndarray:
        """Return the spans (id, version, start, end) of windows that also occur in a document with a smaller id.

        Every window has at least half of its non-anchor bytes on one side of the anchor. For each side, pieces are
        bucketed by the anchor plus those bytes, and buckets with more than one document are suffix-sorted.
        """
        max_offset = self.width - ANCHOR_BYTES
        midpoint = max_offset // 2
        duplicate_spans = [np.zeros((4, 0), np.int64)]
        for min_col, max_col in ((0, midpoint), (midpoint + 1, max_offset)):
            first = self.facts[FIRST].clip(min_col)
            last = self.facts[LAST].clip(max=max_col)
            members = np.flatnonzero(first <= last)
            keys = _row_hashes(self.rows[:, max_col : min_col + self.width])[members]
            order = np.argsort(keys)
            members, buckets = _filter_multi_doc_buckets(
                members[order], _is_run_start(keys[order]), self.facts[DOC_ID]
            )
            split_points = np.unique(
                np.searchsorted(buckets, buckets[::_SORT_BATCH_PIECES])
            )[1:]
            for batch, batch_buckets in zip(
                np.split(members, split_points), np.split(buckets, split_points)
            ):
                if len(batch):
                    duplicate_spans.append(
                        self[batch]._sorted_repeats(
                            batch_buckets, first[batch], last[batch]
                        )
                    )
        return np.concatenate(duplicate_spans, axis=1)

    def _sorted_repeats(
        self, buckets: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        row_bytes = self.rows.shape[1]
        columns = np.arange(first.min(), last.max() + 1)[:, None]
        column, piece = np.nonzero((first <= columns) & (columns <= last))
        suffixes = piece * row_bytes + column + first.min()
        is_group_start = _is_run_start(column) | _is_run_start(buckets[piece])
        sort_suffixes(self.rows.ravel(), suffixes, is_group_start, self.width)

        ids = self.facts[DOC_ID, suffixes // row_bytes]
        group_starts = np.flatnonzero(is_group_start)
        is_duplicate = np.zeros(self.rows.size + 1, bool)
        is_duplicate[1 + suffixes] = ids > np.repeat(
            np.minimum.reduceat(ids, group_starts),
            np.diff(group_starts, append=len(ids)),
        )
        run_starts, run_ends = (
            np.flatnonzero(is_duplicate[1:] != is_duplicate[:-1]).reshape(-1, 2).T
        )
        piece, column = np.divmod(run_starts, row_bytes)
        _, doc_id, version, start, piece_first_col, _ = self.facts[:, piece]
        start = start + column - piece_first_col
        return np.array(
            [doc_id, version, start, start + run_ends - run_starts - 1 + self.width]
        )

    def packed(self, compressor: zstandard.ZstdCompressor) -> tuple[bytes, bytes]:
        """Compress the metadata and unpadded bytes. Ids are delta-encoded and integers are split into byte planes."""
        metadata = self.facts.copy(order="C")
        metadata[DOC_ID, 1:] = np.diff(metadata[DOC_ID])
        planes = (
            metadata.view(np.uint8).reshape(len(metadata), -1, 8).transpose(0, 2, 1)
        )
        return compressor.compress(planes.tobytes()), compressor.compress(
            self.rows[_non_padding_mask(self.facts, self.width)]
        )

    @classmethod
    def unpacked(
        cls, packed_metadata: Sequence[bytes], packed_bytes: Sequence[bytes], width: int
    ) -> "Pieces":
        decompress = zstandard.ZstdDecompressor().decompress
        parts = []
        for packed in packed_metadata:
            planes = np.frombuffer(decompress(packed), np.uint8).reshape(
                LAST + 1, 8, -1
            )
            part = planes.transpose(0, 2, 1).copy().view(np.int64)[:, :, 0]
            part[DOC_ID] = np.cumsum(part[DOC_ID])
            parts.append(part)
        metadata = np.concatenate(parts, axis=1)
        rows = np.zeros((metadata.shape[1], 2 * width - ANCHOR_BYTES), np.uint8)
        bounds = np.cumsum([part.shape[1] for part in parts])
        for part_rows, part, packed in zip(np.split(rows, bounds), parts, packed_bytes):
            part_rows[_non_padding_mask(part, width)] = np.frombuffer(
                decompress(packed), np.uint8
            )
        return cls(width, rows, metadata)


def merged_spans(spans: np.ndarray) -> np.ndarray:
    """Sort spans (id, version, start, end) and merge adjacent or overlapping spans within each document."""
    spans = spans[:, np.lexsort(spans[2::-1])]
    doc_offsets = np.cumsum(_is_run_start(spans[0]) | _is_run_start(spans[1])) << 32
    running_max_end = np.maximum.accumulate(spans[3] + doc_offsets)
    group_starts = np.flatnonzero(
        spans[2] + doc_offsets > np.append(0, running_max_end[:-1])
    )
    return np.vstack(
        [spans[:3, group_starts], np.maximum.reduceat(spans[3], group_starts)]
    )


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _filter_multi_doc_buckets(
    members: np.ndarray, is_bucket_start: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the members of buckets that contain more than one document, along with their bucket ids."""
    buckets = np.cumsum(is_bucket_start)
    is_multi_doc = np.zeros(len(members) + 1, bool)
    is_multi_doc[buckets[_is_run_start(ids[members]) & ~is_bucket_start]] = True
    return members[is_multi_doc[buckets]], buckets[is_multi_doc[buckets]]


def _non_padding_mask(metadata: np.ndarray, width: int) -> np.ndarray:
    """Return a mask over the piece matrix that is true for text bytes and false for padding."""
    prefix_masks = np.tri(2 * width - ANCHOR_BYTES, dtype=bool)
    return prefix_masks.T.copy().take(metadata[FIRST], axis=0) & prefix_masks.take(
        metadata[LAST] + width - 1, axis=0
    )


def _window_minimizers(data: np.ndarray, width: int) -> np.ndarray:
    """Return each window's minimizer, with the anchor hash in the high bits and its position in the low bits."""
    words = np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=(1,))
    minimizers = (
        _mix_bits(_mix_bits(words[:-WORD_BYTES].copy()) + words[WORD_BYTES:])
        << _POSITION_BITS
    )
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    covered = 1
    positions_per_window = width - ANCHOR_BYTES + 1
    while covered < positions_per_window:
        step = min(covered, positions_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    return minimizers


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for start in [
        *range(0, rows.shape[1] - WORD_BYTES, WORD_BYTES),
        rows.shape[1] - WORD_BYTES,
    ]:
        hashes += rows[:, start : start + WORD_BYTES].view("<u8")[:, 0]
        _mix_bits(hashes)
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values *= _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values
