"""Live feed: parse JSON pages of playlist items and group them into polls.

A page is *valid* if its entire body is a well-formed JSON object with an `items` array. A *poll* is the set of
pages for one playlist and hour. Valid responses for the same offset are *deduplicated* to the latest (highest ID).
A poll is *complete* if its deduplicated offsets are 0, 100, 200 and so on and its last page is empty.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, concat, expr, from_json, inline, lit

from trackmart.operators.joins import semi_join_log, skew_join
from trackmart.operators.ranking import last_per_group
from trackmart.operators.rows import with_column_evaluated_once
from trackmart.schemas import PAGE_ITEM, prune_schema

PAGE_SIZE = 100
POLL_KEY = ["playlist_id", "polled_at"]
PAGE_KEY = [*POLL_KEY, "page_offset"]

_SENTINEL = f"seal_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def with_parsed_items(pages: DataFrame, item_type: str) -> DataFrame:
    """Add an `items` column parsed from the body as an array of `item_type`, or null for an invalid page.

    Spark's parser stops after the first JSON value and ignores trailing text. To detect it, the body is
    wrapped in an envelope as the first of exactly two array elements. The envelope and the second element
    use a random sentinel as their field name, so a body cannot pass validation by closing the envelope itself.
    """
    envelope = from_json(
        concat(lit(f'{{"{_SENTINEL}":['), "body", lit(f',{{"{_SENTINEL}":true}}]}}')),
        f"{_SENTINEL} array<struct<items: array<{item_type}>, {_SENTINEL}: boolean>>, malformed string",
        _STRICT_JSON_OPTIONS,
    )
    elements = f"envelope.{_SENTINEL}"
    items = expr(
        f"""CASE WHEN envelope.malformed IS NULL AND size({elements}) = 2 AND get({elements}, 1).{_SENTINEL}
                 THEN get({elements}, 0).items END"""
    )
    return (
        with_column_evaluated_once(pages, "envelope", envelope)
        .withColumn("items", items)
        .drop("envelope")
    )


def with_items(pages: DataFrame, *fields: str) -> DataFrame:
    """Add the parsed `items` column, null for invalid pages. If `fields` are given, parse only those."""
    item_schema = prune_schema(PAGE_ITEM, list(fields)) if fields else PAGE_ITEM
    return with_parsed_items(pages, item_schema.simpleString())


def parse_valid_pages(pages: DataFrame, *fields: str) -> DataFrame:
    """Return the valid pages with `body` replaced by `items` and `item_count`."""
    parsed = with_items(pages, *fields).filter("items IS NOT NULL")
    return parsed.drop("body").withColumn("item_count", array_size("items"))


def count_page_items(pages: DataFrame, *columns: str) -> DataFrame:
    """Return each page's ID, key, extra `columns` and `item_count`, which is null for invalid pages."""
    return with_items(pages, "added_at").selectExpr(
        "page_id", *PAGE_KEY, *columns, "array_size(items) AS item_count"
    )


def page_items(pages: DataFrame, *fields: str) -> DataFrame:
    """Explode valid pages into one row per item, with `playlist_id`, `polled_at` and the item's fields."""
    return with_items(pages, *fields).select(*POLL_KEY, inline("items"))


def extract_track_observations(pages: DataFrame, *fields: str) -> DataFrame:
    """Return the `page_items` rows with a non-null track URI, added as `track_uri`."""
    items = page_items(pages, "track.uri", *fields)
    return items.withColumn("track_uri", col("track.uri")).filter(
        "track_uri IS NOT NULL"
    )


def extract_popularity_observations(pages: DataFrame) -> DataFrame:
    """Return `track_uri`, `polled_at` and `popularity` for each item with a track URI and a popularity."""
    observations = extract_track_observations(pages, "track.popularity")
    return observations.select("track_uri", "polled_at", "track.popularity").filter(
        "popularity IS NOT NULL"
    )


def aggregate_popularity_readings(observations: DataFrame) -> DataFrame:
    """Return one *reading*, the maximum observed popularity, per track and poll time."""
    return observations.groupBy("track_uri", "polled_at").agg(
        F.max("popularity").alias("popularity")
    )


def deduplicate_pages(valid_pages: DataFrame) -> DataFrame:
    """Deduplicate valid pages, keeping the latest response for each poll and offset."""
    return last_per_group(valid_pages, PAGE_KEY, ["page_id"])


def summarize_polls(responses: DataFrame) -> DataFrame:
    """Aggregate the per-response item counts from `count_page_items` into one row per poll."""
    offset_stats = responses.groupBy(*PAGE_KEY).agg(
        expr("count(*) AS responses"),
        expr("count_if(item_count IS NULL) AS unreadable"),
        expr("max_by(item_count, IF(item_count IS NULL, NULL, page_id)) AS kept_items"),
    )
    is_complete = f"""coalesce(
        every(kept_offset >= 0 AND kept_offset = kept_offset DIV {PAGE_SIZE} * {PAGE_SIZE})
        AND max(kept_offset) = (count(kept_offset) - 1) * {PAGE_SIZE}
        AND max_by(kept_items, kept_offset) = 0, false)"""
    return (
        offset_stats.withColumn(
            "kept_offset", expr("IF(kept_items IS NULL, NULL, page_offset)")
        )
        .groupBy(*POLL_KEY)
        .agg(
            expr("sum(responses) AS responses"),
            expr("sum(unreadable) AS unreadable"),
            expr("count(kept_offset) AS pages_kept"),
            expr("coalesce(sum(kept_items), 0) AS item_count"),
            expr(f"{is_complete} AS is_complete"),
        )
    )


def get_complete_polls(responses: DataFrame) -> DataFrame:
    """Return `playlist_id` and `polled_at` for the polls whose pagination completed."""
    return summarize_polls(responses).filter("is_complete").select(*POLL_KEY)


def get_latest_complete_polls(responses: DataFrame) -> DataFrame:
    """Return the latest complete poll for each playlist."""
    return (
        get_complete_polls(responses)
        .groupBy("playlist_id")
        .agg(F.max("polled_at").alias("polled_at"))
    )


def get_current_pages(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the deduplicated, non-empty pages of each playlist's latest complete poll, using stored item counts."""
    valid_pages = responses.select(*PAGE_KEY, "page_id", "item_count").filter(
        "item_count IS NOT NULL"
    )
    latest_polls = get_latest_complete_polls(valid_pages)
    current = skew_join(
        deduplicate_pages(valid_pages).filter("item_count > 0"),
        latest_polls,
        POLL_KEY,
        "left_semi",
    )
    return semi_join_log(pages, current, "page_id", "polled_at")
