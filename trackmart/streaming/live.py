"""Incrementally update the live table from playlist pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from trackmart.feeds import flatten
from trackmart.feeds.pages import (
    PAGE_KEY,
    get_current_pages,
    count_page_items,
    with_items,
)
from trackmart.operators.joins import skew_join
from trackmart.schemas import TRACK_COLUMNS
from trackmart.session import run_concurrently
from trackmart.sources.scratch import materialize
from trackmart.sources.tables import AffectedKeys
from trackmart.sources.warehouse import Warehouse


class LiveTableUpdater:
    """Processes batches of pages and updates each affected playlist to its latest complete poll.

    Pages are logged with their item counts, and only those that become current are fully parsed.
    Older polls stay in the log because a late response can make a complete poll incomplete again,
    forcing the playlist to fall back to the previous one. In the live table, only tracks whose rows
    differ between a playlist's old and new polls are recomputed.
    """

    def __init__(
        self, warehouse: Warehouse, artist_lookups: DataFrame, album_lookups: DataFrame
    ):
        self.table = warehouse.keyed_table("live_tracks", "track_uri")
        self._spark = warehouse.spark
        self._page_log = warehouse.table("landed_pages")
        self._quarantine = warehouse.table("unreadable_pages")
        self._playlist_tracks = warehouse.keyed_table("playlist_tracks", "playlist_id")
        self._genres, self._albums = run_concurrently(
            self._spark,
            lambda: materialize(flatten.build_genre_dimension(artist_lookups)),
            lambda: materialize(flatten.build_album_dimension(album_lookups)),
        )

    def add(self, pages: DataFrame, label: str) -> None:
        """Process one batch of pages. Retries with the same label are idempotent."""
        logged_pages = self._page_log.log(count_page_items(pages, "body"), label)
        malformed_pages = logged_pages.filter("item_count IS NULL").select(
            "page_id", *PAGE_KEY, "body"
        )
        playlist_ids = (
            logged_pages.filter("item_count IS NOT NULL")
            .select("playlist_id")
            .distinct()
        )
        run_concurrently(
            self._spark,
            lambda: self._quarantine.log(malformed_pages, label),
            lambda: self._switch(self._playlist_tracks.touch(playlist_ids)),
        )

    def _switch(self, playlist_keys: AffectedKeys) -> None:
        page_log = self._page_log.read()
        pages = get_current_pages(
            page_log,
            skew_join(page_log, playlist_keys.rows, ["playlist_id"], "left_semi"),
        )
        items = materialize(flatten.flatten_items(with_items(pages), "playlist_id"))
        new_df = materialize(flatten.join_dimensions(items, self._genres, self._albums))
        # Write the live table first: a retry can only detect changed tracks until `playlist_tracks` is updated.
        if self._playlist_tracks.exists():
            self._update_tracks(new_df, playlist_keys)
        else:
            self.table.replace(new_df.select(TRACK_COLUMNS).distinct())
        self._playlist_tracks.upsert(new_df, playlist_keys)

    def _update_tracks(self, new_df: DataFrame, playlist_keys: AffectedKeys) -> None:
        old_df = self._playlist_tracks.rows_of(playlist_keys).withColumn(
            "is_new", lit(False)
        )
        diff_df = (
            old_df.unionByName(new_df.withColumn("is_new", lit(True)))
            .groupBy(TRACK_COLUMNS)
            .agg(expr("every(is_new) = any(is_new) AS is_one_sided"))
            .filter("is_one_sided")
        )
        track_keys = self.table.touch(diff_df.select("track_uri").distinct())

        def filter_changed(df: DataFrame) -> DataFrame:
            return skew_join(df, track_keys.rows, ["track_uri"], "left_semi")

        existing_df = filter_changed(self._playlist_tracks.read())
        other_playlists_df = skew_join(
            existing_df, playlist_keys.rows, ["playlist_id"], "left_anti"
        )
        self.table.upsert(
            other_playlists_df.unionByName(filter_changed(new_df))
            .select(TRACK_COLUMNS)
            .distinct(),
            track_keys,
        )
