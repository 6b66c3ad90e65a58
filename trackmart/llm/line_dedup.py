"""Exact and near-duplicate line removal with a partition-based similarity join, using only DataFrame functions.

If a line is split into k + 1 segments, k edits leave at least one segment intact and shift it only slightly
(Pass-Join; Li et al., 2011). Each distinct line is indexed by its segments and length band, and probes the
index with the few substrings that could match another line's segment. Candidate generation shuffles only
hashes; text is fetched for candidate lines alone and verified with bit-parallel edit distance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    first,
    floor,
    greatest,
    inline,
    lit,
    octet_length,
    posexplode,
    replace,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from trackmart.llm.edit_distance import edit_distance
from trackmart.llm.frames import annotate, bind_once, prepare_lookup_table
from trackmart.operators.joins import skew_join
from trackmart.operators.pairs import tiled_join
from trackmart.sources.scratch import materialize, scratch_scope

# Width of a length band. Lines in a band use the same segment size, so most lines probe only one band.
BAND_WIDTH = 16
_TRIM_CHARS = " \t\r"


def dedup_lines(docs: DataFrame, max_edits: int = 2, min_length: int = 24) -> DataFrame:
    """Remove duplicate lines from `text` and add the counts `n_lines`, `n_exact` and `n_near`.

    A line is removed if an earlier line, ordered by id and then position, is equal to it (exact duplicate) or
    otherwise within `max_edits` edits of it (near duplicate). Near-duplicate matching applies only to lines of at
    least `min_length` characters. Lines are split on line feeds and compared after trimming spaces, tabs and
    carriage returns.

    Blank lines are preserved. Null text stays null and has zero lines. Rows with a null id pass through unchanged
    and are excluded from matching. Duplicate rows count as one document; different texts with the same id are
    ordered by their hash.
    """
    if min_length <= max_edits:
        raise ValueError(
            "min_length must exceed max_edits, or a line cannot be cut into enough segments"
        )
    join_keys = {"doc_id": col("doc_id"), "version": xxhash64("text")}
    keyed_docs = docs.filter("doc_id IS NOT NULL").select(
        *(expr.alias(key) for key, expr in join_keys.items()), "text"
    )
    return annotate(
        docs,
        _find_lines_to_remove(keyed_docs, max_edits, min_length),
        join_keys,
        _line_removal_columns,
    )


@scratch_scope(keep_last=True)
def _find_lines_to_remove(
    docs: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return the line numbers to remove (`gone`) and the near-duplicate count (`near`) per affected document."""
    occurrences = materialize(
        _explode_lines(docs).select(
            "place",
            xxhash64("line").alias("hash"),
            F.hash("line").alias("second_hash"),
            _index_keys(col("line"), col("length"), max_edits, min_length).alias(
                "keys"
            ),
        )
    )
    distinct_lines = materialize(
        occurrences.groupBy("hash", "second_hash").agg(
            F.min("place").alias("place"),
            F.count("*").alias("copies"),
            first("keys").alias("keys"),
        )
    )
    duplicate_hashes = prepare_lookup_table(
        distinct_lines.filter("copies > 1").selectExpr(
            "hash", "second_hash", "place AS first"
        ),
        lit(32),
    )
    exact_duplicates = skew_join(
        occurrences, duplicate_hashes, ["hash", "second_hash"]
    ).filter("place > first")
    near_duplicates = _find_near_duplicate_lines(docs, distinct_lines, max_edits)
    removals = (
        exact_duplicates.selectExpr("place.*", "false AS is_near")
        .unionByName(near_duplicates.selectExpr("place.*", "true AS is_near"))
        .groupBy("doc_id", "version")
        .agg(
            collect_set("line_no").alias("gone"),
            F.expr("size(collect_set(IF(is_near, line_no, NULL))) AS near"),
        )
    )
    return prepare_lookup_table(removals, 4 * F.size("gone"))


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank `line`, with its `length` and a position (`place`) that sorts in corpus order."""
    raw_lines = docs.select(
        "*", posexplode(split("text", "\n")).alias("line_no", "raw")
    )
    # Explode single-element arrays so the trimmed line and its length are computed once, not in every expression.
    trimmed = raw_lines.withColumn(
        "line", explode(array(btrim("raw", lit(_TRIM_CHARS))))
    )
    with_length = trimmed.withColumn("length", explode(array(F.length("line"))))
    return with_length.filter("length > 0").withColumn(
        "place", struct("doc_id", "version", "line_no")
    )


def _index_keys(
    line: Column, length: Column, max_edits: int, min_length: int
) -> Column:
    """Return the hashes of a line's `max_edits` + 1 segments, followed by those of its other probe substrings.

    At least one intact segment has no more edits than segments on either side of it. Each segment is therefore
    positioned relative to the nearer end of the line, and probed at shifts of up to the number of segments
    between it and that end.
    """
    segments = range(max_edits + 1)
    unshifted = [(segment, 0) for segment in segments]
    shifted = [
        (segment, sign * shift)
        for segment in segments
        for shift in range(1, min(segment, max_edits - segment) + 1)
        for sign in (-1, 1)
    ]

    def band_keys(band: Column) -> Column:
        size = ((min_length + band * BAND_WIDTH) / len(segments)).cast("int")
        starts = [
            n * size if 2 * n <= max_edits else length - (len(segments) - n) * size
            for n in segments
        ]
        substrings = [
            (n, F.substring(line, starts[n] + shift + 1, size))
            for n, shift in unshifted + shifted
        ]
        return array(
            *(xxhash64(band, lit(n), substring) for n, substring in substrings)
        )

    line_band = floor((length - min_length) / BAND_WIDTH)
    min_band = greatest(floor((length - max_edits - min_length) / BAND_WIDTH), lit(0))
    bands = [line_band - offset for offset in range(-(-max_edits // BAND_WIDTH) + 1)]
    return concat(
        *(when(band >= min_band, band_keys(band)).otherwise(array()) for band in bands)
    )


def _find_near_duplicate_lines(
    docs: DataFrame, distinct_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return the `place` of each distinct line within `max_edits` of an earlier line. May contain duplicates.

    One match is enough, so each line is first compared with the earliest line under each of its keys. This
    resolves large groups of variants in linear time. Only unmatched lines are then compared with the other
    lines that share their keys.
    """
    index_entries = distinct_lines.select(
        "place", posexplode("keys").alias("slot", "key")
    )
    shared_keys = (
        index_entries.groupBy("key")
        .agg(F.count("*").alias("lines"), F.min("slot").alias("slot"))
        .filter(f"lines > 1 AND slot <= {max_edits}")
    )
    members = materialize(
        skew_join(
            index_entries.drop("slot"),
            prepare_lookup_table(shared_keys.drop("slot")),
            ["key"],
        )
    )
    texts = materialize(_lookup_line_texts(docs, members))
    earliest = members.groupBy("key").agg(F.min("place").alias("earlier"))
    initial_pairs = materialize(
        skew_join(members, earliest, ["key"]).filter("earlier < place"),
        replacing=members,
    )
    matched = materialize(_verify_pairs(initial_pairs, texts, max_edits))
    remaining_pairs = _remaining_candidate_pairs(
        initial_pairs.filter("lines > 2").select("key", "place"),
        matched,
        texts,
        max_edits,
    )
    return matched.unionByName(_verify_pairs(remaining_pairs, texts, max_edits))


def _lookup_line_texts(docs: DataFrame, positions: DataFrame) -> DataFrame:
    line_numbers = positions.groupBy("place.doc_id", "place.version").agg(
        collect_set("place.line_no").alias("wanted")
    )
    matched_docs = skew_join(
        docs,
        prepare_lookup_table(line_numbers, 4 * F.size("wanted")),
        ["doc_id", "version"],
    )

    def select_lines(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda line_no: struct(
                line_no.alias("line_no"), lines[line_no].alias("raw")
            ),
        )

    lines = matched_docs.select(
        "doc_id", "version", inline(bind_once(split("text", "\n"), select_lines))
    )
    position = struct("doc_id", "version", "line_no")
    return lines.select(
        position.alias("place"), btrim("raw", lit(_TRIM_CHARS)).alias("line")
    ).distinct()


def _remaining_candidate_pairs(
    members: DataFrame, matched: DataFrame, texts: DataFrame, max_edits: int
) -> DataFrame:
    """Pair each unmatched line (`place`) with `earlier` lines that share a key, pruning by edit distance bounds.

    Lines generated from one template all share a segment, so keys are subdivided. An edit affects at most two
    characters, so near duplicates have an identical subsequence in at least one of 2k + 1 character classes.
    For the same reason, at most 2k characters differ in the parity of their count.
    """
    num_classes = 2 * max_edits + 1
    sketches = (
        texts.join(members, "place", "left_semi")
        .selectExpr(
            "place", "transform(split(line, ''), letter -> ascii(letter)) AS codes"
        )
        .selectExpr(
            "place",
            "size(codes) AS length",
            "aggregate(codes, 0L, (bits, code) -> bits ^ shiftleft(1L, code % 61)) AS parities",
            f"transform(sequence(1, {num_classes}), n -> xxhash64(n, filter(codes, c -> c % {num_classes} = n - 1))) AS parts",
        )
        .join(matched.distinct().withColumn("is_settled", lit(True)), "place", "left")
    )
    # With a plain explode, the optimizer would push an empty-array filter down to the scan and recompute `parts`.
    rekeyed = materialize(
        members.join(sketches, "place")
        .withColumn("part", explode_outer("parts"))
        .select(
            xxhash64("key", "part").alias("key"),
            "place",
            "length",
            "parities",
            "is_settled",
        )
    )
    candidates = rekeyed.selectExpr(
        "key",
        "place AS earlier",
        "length AS other_length",
        "parities AS other_parities",
    )
    return tiled_join(rekeyed.filter("is_settled IS NULL"), candidates, ["key"]).filter(
        f"earlier < place AND abs(length - other_length) <= {max_edits} "
        f"AND bit_count(parities ^ other_parities) <= {2 * max_edits}"
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, max_edits: int) -> DataFrame:
    """Return the `place` of each candidate pair whose edit distance is at most `max_edits`."""
    with_line = skew_join(pairs.select("place", "earlier").distinct(), texts, ["place"])
    with_both_lines = skew_join(with_line, texts.toDF("earlier", "other"), ["earlier"])
    return with_both_lines.filter(
        edit_distance(col("line"), col("other"), max_edits) <= max_edits
    ).select("place")


def _line_removal_columns(removal: Column) -> dict[str, Column]:
    def rebuild_text(lines: Column) -> Column:
        retained_line_numbers = array_except(
            sequence(lit(0), F.size(lines) - 1), removal["gone"]
        )
        return array_join(
            transform(retained_line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    newlines = octet_length("text") - octet_length(replace("text", lit("\n")))
    counts = {
        "n_lines": newlines + 1,
        "n_exact": F.size(removal["gone"]) - removal["near"],
        "n_near": removal["near"],
    }
    text = when(removal.isNull(), col("text")).otherwise(
        bind_once(split("text", "\n"), rebuild_text)
    )
    return {"text": text} | {
        name: coalesce(count, lit(0)).cast("long") for name, count in counts.items()
    }
