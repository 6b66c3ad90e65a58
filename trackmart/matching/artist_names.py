"""Resolve the comma-separated tokens of `artist_names`, which the models group by, to artist URIs.

A token may be part of a name that contains a comma, a variant spelling, or a name shared by several artists.
The row's artist URIs identify who is credited. Each token of each distinct credit list is resolved by the
first rule that matches:

1. the artist in that list whose known name contains the token, or the closest by position if there are several;
2. the artist at the same position, if the name and URI lists have equal length and that artist is unmatched;
3. the only unmatched artist in that list;
4. the only artist in the whole dataset with this name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collate,
    exists,
    expr,
    lit,
    nullif,
    regexp_replace,
    when,
)

from trackmart.feeds.lookups import get_latest_names
from trackmart.functions.lists import pieces
from trackmart.operators.joins import skew_join
from trackmart.operators.ranking import most_frequent
from trackmart.operators.rows import explode_comma_list
from trackmart.sources.scratch import materialize


def resolve_artist_names(tracks: DataFrame, artist_lookups: DataFrame) -> DataFrame:
    """Return one row per non-empty name token (`artist_name`) and artist it resolves to.

    `artist_uri` and `resolved_name` identify the artist. `resolution` is 'exact', 'variant_spelling',
    'comma_split', 'other_name' or, if the artist is null, 'unresolved'. `occurrences` counts the token's
    mentions that resolve to this artist, and `share` is their fraction of all its mentions. `is_ambiguous`
    is true if the token resolves to more than one artist.
    """
    credit_lists = materialize(_credit_lists(tracks))
    canonical_names = materialize(_canonical_names(credit_lists, artist_lookups))
    counts = materialize(
        _resolve_mentions(credit_lists, canonical_names)
        .groupBy("artist_name", "artist_uri")
        .agg(F.sum("rows").alias("occurrences"))
    )
    totals = counts.groupBy("artist_name").agg(
        expr("sum(occurrences) AS mentions"),
        expr("count(artist_uri) > 1 AS is_ambiguous"),
    )
    token = col("artist_name")
    resolved_name = col("resolved_name")
    resolution = (
        when(col("artist_uri").isNull(), "unresolved")
        .when(token == resolved_name, "exact")
        .when(_name_key(token) == _name_key(resolved_name), "variant_spelling")
        .when(
            exists(
                pieces(resolved_name), lambda part: _name_key(part) == _name_key(token)
            ),
            "comma_split",
        )
        .otherwise("other_name")
    )
    return (
        skew_join(
            skew_join(counts, totals, ["artist_name"]),
            canonical_names,
            ["artist_uri"],
            "left",
        )
        .withColumn(
            "resolved_name",
            expr("IF(artist_uri IS NULL, NULL, coalesce(known_name, artist_name))"),
        )
        .withColumns(
            {"resolution": resolution, "share": expr("occurrences / mentions")}
        )
        .select(
            "artist_name",
            "artist_uri",
            "resolved_name",
            "resolution",
            "occurrences",
            "share",
            "is_ambiguous",
        )
    )


def _name_key(name: Column) -> Column:
    """Build a match key without punctuation or whitespace, collated to ignore case, accents and Unicode form."""
    stripped = nullif(regexp_replace(name, r"[\p{P}\p{Z}\s]+", ""), lit(""))
    return collate(coalesce(stripped, name), "UNICODE_CI_AI")


def _credit_lists(tracks: DataFrame) -> DataFrame:
    """Return the distinct credit lists, filling missing artist URIs from rows with the same track and names."""
    join_keys = ["track_uri", "artist_names"]
    variants = (
        tracks.filter("artist_names IS NOT NULL")
        .groupBy(*join_keys, "artist_uri")
        .count()
    )
    fallback_uris = (
        variants.dropna()
        .groupBy(*join_keys)
        .agg(expr("max_by(artist_uri, struct(count, artist_uri)) AS usual"))
    )
    return (
        skew_join(variants, fallback_uris, join_keys, "left")
        .groupBy(
            array_remove(pieces("artist_names"), "").alias("names"),
            array_remove(
                pieces(expr("coalesce(nullif(artist_uri, ''), usual, '')")), ""
            ).alias("uris"),
        )
        .agg(F.sum("count").alias("rows"))
        .withColumn("list_id", expr("md5(to_json(struct(names, uris)))"))
    )


def _canonical_names(credit_lists: DataFrame, artist_lookups: DataFrame) -> DataFrame:
    """Return each URI's `known_name`: its lookup name, or else its most frequent name in unambiguous credit lists.

    Lookup names are sometimes all uppercase, so the catalog spelling is preferred when both have the same match key.
    """
    full_names_expr = (
        "IF(size(uris) = 1, array(concat_ws(', ', array_distinct(names))), names)"
    )
    unambiguous_credits = credit_lists.filter(
        "size(names) = size(uris) OR (size(uris) = 1 AND size(names) > 0)"
    ).selectExpr(
        f"inline(arrays_zip(uris, {full_names_expr})) AS (artist_uri, credited)"
    )
    credited_name = col("credited")
    lookup_name = col("artist_name")
    known_name = when(
        _name_key(credited_name) != _name_key(lookup_name), lookup_name
    ).otherwise(coalesce(credited_name, lookup_name))
    joined = most_frequent(unambiguous_credits, ["artist_uri"], "credited").join(
        get_latest_names(artist_lookups), "artist_uri", "full"
    )
    return joined.select("artist_uri", known_name.alias("known_name"))


def _resolve_mentions(credit_lists: DataFrame, canonical_names: DataFrame) -> DataFrame:
    """Return each token of each credit list with its `rows` count and `artist_uri`, null if no rule matches."""
    mentions = credit_lists.selectExpr(
        "list_id", "rows", "posexplode(names) AS (place, artist_name)"
    ).withColumn("key", _name_key(col("artist_name")))
    uri_positions = credit_lists.selectExpr(
        "list_id",
        "size(names) = size(uris) AS aligned",
        "posexplode(uris) AS (seat, artist_uri)",
    )
    name_tokens = explode_comma_list(canonical_names, "known_name", "part").select(
        "artist_uri", _name_key(col("part")).alias("key")
    )
    name_matches = materialize(
        mentions.join(
            skew_join(uri_positions, name_tokens, ["artist_uri"]), ["list_id", "key"]
        )
        .groupBy("list_id", "place")
        .agg(expr("min_by(artist_uri, struct(abs(seat - place), seat)) AS artist_uri"))
    )
    unmatched_uris = uri_positions.join(
        name_matches, ["list_id", "artist_uri"], "left_anti"
    )
    position_matches = unmatched_uris.filter("aligned").selectExpr(
        "list_id", "seat AS place", "artist_uri AS same_place"
    )
    unique_uri_expr = "IF(min(artist_uri) = max(artist_uri), min(artist_uri), NULL)"
    unique_uri_by_list = unmatched_uris.groupBy("list_id").agg(
        expr(f"{unique_uri_expr} AS only_free")
    )
    unique_uri_by_name = canonical_names.groupBy(
        _name_key(col("known_name")).alias("key")
    ).agg(expr(f"{unique_uri_expr} AS only_bearer"))
    candidates = (
        mentions.join(name_matches, ["list_id", "place"], "left")
        .join(position_matches, ["list_id", "place"], "left")
        .join(unique_uri_by_list, "list_id", "left")
    )
    return skew_join(candidates, unique_uri_by_name, ["key"], "left").selectExpr(
        "artist_name",
        "rows",
        "coalesce(artist_uri, same_place, only_free, only_bearer) AS artist_uri",
    )
