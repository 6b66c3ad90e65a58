"""Backfill missing values in a track table from the lookup logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, lit, transform, when

from trackmart.feeds.flatten import (
    build_album_dimension,
    build_genre_dimension,
    join_dimensions,
)
from trackmart.functions.lists import pieces
from trackmart.functions.text import after_prefix, is_blank
from trackmart.schemas import ALBUM_URI_PREFIX, ARTIST_URI_PREFIX, TRACK_COLUMNS
from trackmart.sources.scratch import materialize
from trackmart.sources.tables import Table

ENRICHMENT_COLUMNS = ("artist_genres", "label", "copyrights")


def enrich(
    target: Table, artist_lookups: DataFrame, album_lookups: DataFrame
) -> DataFrame:
    """Backfill the table's blank values and return all its rows with an unpersisted `filled_count` column.

    Only rows with a blank value are joined to the lookups; the rest are copied without a shuffle. The result
    is valid until the next write to the table.
    """
    existing = target.read()
    has_blank = is_blank("artist_genres") | is_blank("label") | is_blank("copyrights")
    filled = materialize(
        fill_blanks(existing.filter(has_blank), artist_lookups, album_lookups)
    )
    updated = (
        existing.filter(~has_blank)
        .withColumn("filled_count", lit(0))
        .unionByName(filled)
    )
    if not filled.filter("filled_count > 0").isEmpty():
        target.replace(updated.select(*TRACK_COLUMNS))
    return updated


def fill_blanks(
    tracks: DataFrame, artist_lookups: DataFrame, album_lookups: DataFrame
) -> DataFrame:
    """Fill blank genres, labels and copyrights using the same logic as the live load, preserving all rows.

    A blank is left unchanged if the latest lookup value is also blank. `filled_count` counts the changed columns.
    """
    artist_ids = transform(
        pieces("artist_uri"), lambda uri: after_prefix(uri, ARTIST_URI_PREFIX)
    )
    items = tracks.withColumns(
        {
            "artist_ids": array_compact(artist_ids),
            "album_id": after_prefix(F.col("album_uri"), ALBUM_URI_PREFIX),
        }
    ).withColumnsRenamed({name: f"old_{name}" for name in ENRICHMENT_COLUMNS})
    can_fill = {
        name: is_blank(f"old_{name}") & ~is_blank(name) for name in ENRICHMENT_COLUMNS
    }
    return (
        join_dimensions(
            items,
            build_genre_dimension(artist_lookups),
            build_album_dimension(album_lookups),
        )
        .withColumn("filled_count", sum(cond.cast("int") for cond in can_fill.values()))
        .withColumns(
            {
                col: when(cond, F.col(col)).otherwise(F.col(f"old_{col}"))
                for col, cond in can_fill.items()
            }
        )
        .select(*TRACK_COLUMNS, "filled_count")
    )
