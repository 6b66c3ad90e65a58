"""Current playlist snapshots, built from the polled pages because the live table merges all playlists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, count_if

from trackmart.feeds.flatten import build_genre_dimension
from trackmart.feeds.pages import (
    POLL_KEY,
    get_current_pages,
    count_page_items,
    page_items,
)
from trackmart.functions.numbers import to_minutes
from trackmart.operators.joins import skew_join
from trackmart.operators.ranking import most_frequent
from trackmart.sources.scratch import materialize

_FIELDS = [
    f"track.{name}"
    for name in ("uri", "duration_ms", "popularity", "explicit", "artists.id")
]


def profiles(pages: DataFrame, artist_lookups: DataFrame) -> DataFrame:
    """Return each playlist's size, duration, popularity and top genre as of its latest complete poll.

    Playlists with no tracks in that poll are omitted. Duplicate tracks count towards every metric except
    `track_count`. Each entry uses the genres of its lead artist.
    """
    items = page_items(
        get_current_pages(pages, materialize(count_page_items(pages))), *_FIELDS
    )
    entries = materialize(
        items.filter("track IS NOT NULL").select(*POLL_KEY, "track.*")
    )
    totals = entries.groupBy(*POLL_KEY).agg(
        count("*").alias("entries"),
        count_distinct("uri").alias("track_count"),
        to_minutes(F.sum("duration_ms")).alias("total_minutes"),
        avg("popularity").alias("avg_popularity"),
        count_if("explicit").alias("explicit_entries"),
    )
    lead_artists = entries.selectExpr("playlist_id", "get(artists, 0).id AS artist_id")
    entry_genres = skew_join(
        lead_artists, build_genre_dimension(artist_lookups), ["artist_id"]
    )
    return totals.join(
        most_frequent(entry_genres, ["playlist_id"], "genre"), "playlist_id", "left"
    ).selectExpr(
        *totals.columns,
        "genre AS top_genre",
        "coalesce(occurrences, 0) AS top_genre_entries",
    )
