"""Flatten the nested items of parsed pages and enrich them by joining to the lookup logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    inline,
    posexplode,
    sort_array,
)

from trackmart.feeds.lookups import get_latest_details, get_latest_genres
from trackmart.feeds.pages import PAGE_KEY, deduplicate_pages, parse_valid_pages
from trackmart.functions.lists import joined, format_copyrights
from trackmart.functions.numbers import to_minutes
from trackmart.functions.times import parse_iso_date, iso_instant, pad_partial_date
from trackmart.operators.joins import skew_join

ARCHIVED_ITEM_SCHEMA = """playlist_id string, polled_at timestamp, page_offset int, item_index int, track_uri string,
    track_name string, artist_ids string, album_id string, isrc string, duration_ms bigint, popularity int,
    added_by string, added_at timestamp"""


def flatten_items(parsed_pages: DataFrame, *page_columns: str) -> DataFrame:
    """Return one flat row per item that has a track, with `artist_ids` and `album_id` as dimension join keys."""
    items = parsed_pages.select(*page_columns, inline("items")).filter(
        "track IS NOT NULL"
    )
    derived_columns = {
        "duration_min": to_minutes(col("track.duration_ms")),
        "artist_names": joined("track.artists.name"),
        "artist_uri": joined("track.artists.uri"),
        "release_date": parse_iso_date(
            pad_partial_date(col("track.album.release_date"))
        ),
        "added_at": iso_instant(col("added_at")),
    }
    return items.withColumns(derived_columns).selectExpr(
        *page_columns,
        *derived_columns,
        "track.uri AS track_uri",
        "track.name AS track_name",
        "track.disc_number AS disk_number",
        "track.track_number",
        "track.explicit",
        "track.popularity",
        "track.external_ids.isrc",
        "track.album.uri AS album_uri",
        "track.album.name AS album_name",
        "added_by.id AS added_by",
        "track.artists.id AS artist_ids",
        "track.album.id AS album_id",
    )


def build_genre_dimension(artist_lookups: DataFrame) -> DataFrame:
    """Return one row per `artist_id` and current `genre`."""
    return get_latest_genres(artist_lookups).select(
        "artist_id", explode("genres").alias("genre")
    )


def build_album_dimension(album_lookups: DataFrame) -> DataFrame:
    """Return one row per `album_id`, with its current `label` and its `copyrights` formatted as a string."""
    albums = get_latest_details(album_lookups, "album_id", "label", "copyrights")
    return albums.withColumn("copyrights", format_copyrights("copyrights"))


def join_dimensions(
    items: DataFrame, genres: DataFrame, albums: DataFrame
) -> DataFrame:
    """Left join genres, label and copyrights onto the output of `flatten_items` and drop the join keys.

    Genres are aggregated once per distinct artist list rather than per item, so each collected set is bounded
    by the genres of one track's artists. `items` is read twice and should be materialized.
    """
    artist_credits = (
        items.select("artist_ids")
        .distinct()
        .withColumn("artist_id", explode("artist_ids"))
    )
    genres_by_artists = (
        skew_join(artist_credits, genres, ["artist_id"])
        .groupBy("artist_ids")
        .agg(joined(sort_array(collect_set("genre"))).alias("artist_genres"))
    )
    with_genres = skew_join(items, genres_by_artists, ["artist_ids"], "left").fillna(
        {"artist_genres": ""}
    )
    return skew_join(with_genres, albums, ["album_id"], "left").drop(
        "artist_ids", "album_id"
    )


def archived_items(pages: DataFrame) -> DataFrame:
    """Return one row per item of each deduplicated page, including incomplete polls and items with no track."""
    track_fields = [
        "uri",
        "name",
        "artists.id",
        "album.id",
        "external_ids",
        "duration_ms",
        "popularity",
    ]
    valid_pages = parse_valid_pages(
        pages, "added_at", "added_by", *[f"track.{field}" for field in track_fields]
    )
    return (
        deduplicate_pages(valid_pages.select(*PAGE_KEY, "page_id", "items"))
        .select(*PAGE_KEY, posexplode("items").alias("item_index", "item"))
        .withColumns(
            {
                "artist_ids": joined("item.track.artists.id"),
                "added_at": iso_instant(col("item.added_at")),
            }
        )
        .selectExpr(
            *PAGE_KEY,
            "item_index",
            "item.track.uri AS track_uri",
            "item.track.name AS track_name",
            "artist_ids",
            "item.track.album.id AS album_id",
            "item.track.external_ids.isrc",
            "item.track.duration_ms",
            "item.track.popularity",
            "item.added_by.id AS added_by",
            "added_at",
        )
    )
