"""Match rows to catalog tracks when their URI is missing or refers to a curator's local file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    nullif,
    octet_length,
    struct,
    trim,
    when,
)

from trackmart.functions.lists import first_piece
from trackmart.functions.text import ascii_lower
from trackmart.matching.recordings import normalize_isrc
from trackmart.operators.joins import prefilter_by_keys, skew_join
from trackmart.schemas import LOCAL_URI_PREFIX, TRACK_URI_PREFIX
from trackmart.sources.scratch import materialize_with_metrics

_PASSTHROUGH_COLUMNS = [
    "origin",
    "track_uri",
    "track_name",
    "artist_names",
    "album_name",
    "added_by",
    "added_at",
]


def recover_uris(tracks: DataFrame) -> DataFrame:
    """Return the unidentified rows with `match_rule` and `matched_uri`. `tracks` must have an `origin` column.

    The first rule that matches exactly one track is used. Otherwise the row is 'ambiguous' if a rule matches
    several tracks, or 'none' if no rule matches. Catalog rows are aggregated to the min and max URI per match
    key before the shuffle, so a key shared by many tracks causes no join fan-out.
    """
    uri = col("track_uri")
    match_keys = _match_keys()
    keyed_tracks = tracks.select(
        *_PASSTHROUGH_COLUMNS, *[key.alias(rule) for rule, key in match_keys.items()]
    )
    catalog_tracks = keyed_tracks.filter(uri.startswith(TRACK_URI_PREFIX))
    unidentified, key_counts = materialize_with_metrics(
        keyed_tracks.filter(uri.isNull() | uri.startswith(LOCAL_URI_PREFIX)),
        **{rule: count(rule) for rule in match_keys},
    )
    joined = unidentified
    for rule in match_keys:
        candidates = prefilter_by_keys(
            catalog_tracks.filter(col(rule).isNotNull()),
            unidentified,
            rule,
            key_counts[rule],
        )
        unique_uri = when(F.min(uri) == F.max(uri), F.min(uri))
        rule_result = struct(lit(rule).alias("rule"), unique_uri.alias("uri"))
        joined = skew_join(
            joined,
            candidates.groupBy(rule).agg(rule_result.alias(f"by_{rule}")),
            [rule],
            "left",
        )
    rule_results = array_compact(array(*[f"by_{rule}" for rule in match_keys]))
    match = get(F.filter(rule_results, lambda result: result["uri"].isNotNull()), 0)
    failure_reason = when(array_size(rule_results) > 0, "ambiguous").otherwise("none")
    return joined.select(
        *_PASSTHROUGH_COLUMNS,
        coalesce(match["rule"], failure_reason).alias("match_rule"),
        match["uri"].alias("matched_uri"),
    )


def _match_keys() -> dict[str, Column]:
    """Return the match key expression for each rule, ordered from most to least reliable."""
    position_columns = [
        col(name).cast("string")
        for name in ("album_uri", "disk_number", "track_number")
    ]
    name_columns = [trim("track_name"), trim("album_name"), first_piece("artist_names")]
    return {
        "album_place": _composite_key(*position_columns),
        "isrc": normalize_isrc("isrc"),
        "title": ascii_lower(_composite_key(*name_columns)),
    }


def _composite_key(*columns: Column) -> Column:
    """Concatenate strings into a key, length-prefixed to avoid collisions; return null if any is null or empty."""
    return concat(
        *[
            concat(nullif(octet_length(column), lit(0)), lit(":"), column)
            for column in columns
        ]
    )
