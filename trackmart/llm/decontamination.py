"""Detect and remove benchmark contamination by streaming the corpus through a suffix automaton of benchmark items.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
The automaton is broadcast to avoid shuffling the corpus.
"""

import math
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    concat,
    length,
    lit,
    pmod,
    size,
    split,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from trackmart.llm.batches import iter_slices, use_small_batches
from trackmart.llm.frames import bind_once, share, utf8_bytes, with_struct_fields
from trackmart.llm.suffix_automaton import UNKNOWN, SuffixAutomaton
from trackmart.sources.scratch import materialize

# A shard with this much item text produces an automaton of about 90 MB.
SHARD_BYTES = 8 * 2**20

# Half-open [start, end) ranges of word indices.
WordRanges = list[tuple[int, int]]

_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()
_SPAN_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("first_word", "end_word", "start", "end")]
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    coverage: float = 1.0,
    shard_bytes: int = SHARD_BYTES,
    across_cuts: bool = False,
) -> DataFrame:
    """Add `n_words`, `n_hit`, the matched `item_ids` (sorted strings) and the matched `spans` to each document.

    A match must be at least `window` words long or cover the fraction `coverage` of its item (`item_id`, `text`).
    A span is a maximal run of matched words: (first_word, end_word) in words and (start, end) in code points,
    zero-based and end-exclusive. Benchmarks over `shard_bytes` are sharded, with one corpus scan per shard.

    Removing a span makes the words on either side adjacent, which can create a new match. With `across_cuts`,
    these matches are included by rescanning until none remain. Each shard matches across its own spans and
    those of earlier shards.

    Null text has no words, and items without words match nothing. Duplicate item ids are listed once. Items
    with a null id still match words but are not listed. Document ids are not used.
    """
    if window < 1 or not 0 < coverage <= 1:
        raise ValueError("window must be positive, and coverage above 0 and at most 1")
    use_small_batches(docs.sparkSession)
    items = items.select(col("item_id").cast("string"), utf8_bytes().alias("text"))
    num_shards = math.ceil(
        (items.agg(F.sum(length("text"))).first()[0] or 1) / shard_bytes
    )
    result_df = with_struct_fields(
        docs, lit(None).cast(from_arrow_type(_SCAN_RESULT_TYPE))
    )
    materialized_df = None
    for shard in range(num_shards):
        if shard:
            result_df = materialized_df = materialize(
                result_df, replacing=materialized_df
            )
        rows = (
            items.where(pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard)
            .distinct()
            .collect()
        )
        item_words = [_tokenize(bytes(row.text)) for row in rows]
        widths = [min(window, math.ceil(coverage * len(words))) for words in item_words]
        result_df = _scan_shard(
            result_df,
            SuffixAutomaton.build(item_words, widths),
            [row.item_id for row in rows],
            across_cuts,
        )
    return result_df


def remove_contamination(
    scanned_df: DataFrame, max_hit_share: float = 0.5
) -> DataFrame:
    """Replace each matched span in `text` with a newline, given the output of `find_contamination`.

    Documents whose fraction of matched words exceeds `max_hit_share` are mostly benchmark text and are dropped.
    """

    def extract_clean_segments(characters: Column) -> Column:
        starts = concat(array(lit(0)), col("spans.end"))
        ends = concat(col("spans.start"), array(size(characters)))
        return zip_with(
            starts,
            ends,
            lambda start, end: array_join(
                F.slice(characters, start + 1, end - start), ""
            ),
        )

    cleaned_text = array_join(
        bind_once(split("text", ""), extract_clean_segments), "\n"
    )
    filtered_df = scanned_df.where(col("n_hit") <= max_hit_share * col("n_words"))
    return filtered_df.withColumn(
        "text", when(col("n_hit") > 0, cleaned_text).otherwise(col("text"))
    )


def _scan_shard(
    df: DataFrame,
    automaton: SuffixAutomaton,
    item_ids: list[str | None],
    across_cuts: bool,
) -> DataFrame:
    """Scan with one shard's automaton and merge its matches with those of earlier shards."""
    load_model = share(df.sparkSession, (automaton, item_ids, across_cuts))

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        model = load_model()
        for columns in batches:
            for rows in iter_slices(columns[0]):
                yield pa.array(
                    _scan_texts(
                        *model, *(column[rows].to_pylist() for column in columns)
                    ),
                    _SCAN_RESULT_TYPE,
                )

    # Mark the UDF nondeterministic so that filtering on a result field does not make Spark evaluate it twice.
    return with_struct_fields(
        df, scan.asNondeterministic()(utf8_bytes(), "item_ids", "spans")
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _scan_texts(
    automaton: SuffixAutomaton,
    item_ids: list[str | None],
    across_cuts: bool,
    texts: list[bytes],
    previous_ids: list,
    previous_spans: list,
) -> list[tuple]:
    streams = [
        [*map(automaton.vocabulary.get, _tokenize(text), repeat(UNKNOWN)), UNKNOWN]
        for text in texts
    ]
    ranges = [
        [(span["first_word"], span["end_word"]) for span in spans or ()]
        for spans in previous_spans
    ]
    matched_ids = [set(ids or ()) for ids in previous_ids]
    # Word positions to scan next, per text: initially all of them, then those left after removing matched spans.
    pending = {row: range(len(stream)) for row, stream in enumerate(streams)}
    tokens = streams
    while pending:
        to_rescan = {}
        for (row, positions), (new_ranges, items) in zip(
            pending.items(), _find_matches(automaton, tokens)
        ):
            ranges[row] = _merge_ranges(
                ranges[row]
                + [
                    (positions[start], positions[end - 1] + 1)
                    for start, end in new_ranges
                ]
            )
            matched_ids[row].update(item_ids[item] for item in items)
            if across_cuts and len(streams[row]) - _count_covered_words(
                ranges[row]
            ) < len(positions):
                to_rescan[row] = _get_uncovered_positions(
                    ranges[row], len(streams[row])
                )
        pending = to_rescan
        tokens = [
            [streams[row][pos] for pos in positions]
            for row, positions in to_rescan.items()
        ]
    return [
        (
            len(stream) - 1,
            _count_covered_words(doc_ranges),
            sorted(ids - {None}),
            _ranges_to_spans(text, doc_ranges) if doc_ranges else [],
        )
        for text, stream, doc_ranges, ids in zip(texts, streams, ranges, matched_ids)
    ]


def _find_matches(
    automaton: SuffixAutomaton, streams: list[list[int]]
) -> Iterator[tuple[WordRanges, set[int]]]:
    """Yield the matched word ranges and item indices for each token stream. Streams must end with `UNKNOWN`."""
    starts = np.cumsum([0, *map(len, streams)])
    ends, states, lengths = automaton.window_ends(
        np.fromiter(chain.from_iterable(streams), np.int32, starts[-1])
    )
    bounds = np.searchsorted(ends, starts).tolist()
    for row in range(len(streams)):
        ranges, matched_items, max_widths = [], set(), {}
        for i in range(bounds[row], bounds[row + 1]):
            match = states[i], lengths[i]
            if match not in max_widths:
                widths, items = zip(*automaton.windows_at(*match))
                max_widths[match] = max(widths)
                matched_items.update(items)
            end = int(ends[i] - starts[row]) + 1
            ranges.append((end - max_widths[match], end))
        yield ranges, matched_items


def _count_covered_words(ranges: WordRanges) -> int:
    return sum(end - start for start, end in ranges)


def _get_uncovered_positions(ranges: WordRanges, num_words: int) -> list[int]:
    bounds = [0, *chain.from_iterable(ranges), num_words]
    return list(chain.from_iterable(map(range, bounds[::2], bounds[1::2])))


def _merge_ranges(ranges: WordRanges) -> WordRanges:
    """Sort the ranges and merge overlapping or adjacent ones."""
    merged: WordRanges = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _ranges_to_spans(
    text: bytes, ranges: WordRanges
) -> list[tuple[int, int, int, int]]:
    """Extend each word range with its start and end offsets in code points."""
    codes = np.frombuffer(text.translate(_NORMALIZATION_TABLE), np.uint8)
    leading_bytes = codes[codes & 0xC0 != 0x80]
    word_starts, word_ends = (
        np.flatnonzero(np.diff(leading_bytes != 32, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    return [
        (start, end, int(word_starts[start]), int(word_ends[end - 1]))
        for start, end in ranges
    ]
