"""Registry of the 14 stored models, with their inputs and output sort order."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from trackmart.models import artists, genres, tracks

FACT_TABLE = "combine_tracks"


@dataclass(frozen=True)
class Model:
    """Definition of a stored model.

    `compute` takes one DataFrame per name in `inputs`. `key` is the unique key; without one, duplicates are allowed.
    In `order`, a leading '-' means descending. In a `row_wise` model, each output row depends on a single track row.
    `stored_by` is a subset of the key that clusters the stored files, with only a few rows per value.
    A model that is not `row_wise` returns the same result for the fact table and for its `track_totals`.
    If it `reuses` another model, `compute` also accepts that model's output to avoid recomputing it.
    """

    compute: Callable[..., DataFrame]
    inputs: tuple[str, ...] = (FACT_TABLE,)
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    row_wise: bool = False
    stored_by: tuple[str, ...] = ()
    reuses: str | None = None

    def presented(self, df: DataFrame) -> DataFrame:
        """Sort the stored rows by `order`. Files do not preserve row order, so sorting happens on read."""
        sort_columns = [
            desc(key[1:]) if key.startswith("-") else asc(key) for key in self.order
        ]
        return df.orderBy(*sort_columns) if sort_columns else df


MODELS = {
    FACT_TABLE: Model(
        tracks.combine, inputs=("live_tracks", "historic_tracks"), row_wise=True
    ),
    "historic_popular": Model(
        tracks.popular, inputs=("historic_tracks",), row_wise=True
    ),
    "live_popular": Model(tracks.popular, inputs=("live_tracks",), row_wise=True),
    "label_activity": Model(
        tracks.label_activity, key=("label",), order=("-total_tracks", "label")
    ),
    "track_age": Model(
        tracks.by_release_year, key=("release_year",), order=("release_year",)
    ),
    "genre_combined": Model(genres.title_genres, key=("track_name", "final_genre")),
    "genre_summary": Model(
        genres.summary, key=("genre",), order=("-total_tracks", "genre")
    ),
    "genre_by_year": Model(
        genres.by_year,
        key=("release_year", "genre"),
        order=("release_year", "-total_tracks", "genre"),
    ),
    "genre_artist": Model(genres.with_artists, row_wise=True),
    "genre_artist_popularity": Model(
        genres.artist_popularity,
        key=("genre", "artist_name", "track_name"),
        order=("genre", "-genre_popularity", "artist_name", "track_name"),
        stored_by=("artist_name", "track_name"),
    ),
    "artist_collab": Model(artists.collaborations, key=("artist_a", "artist_b")),
    "artist_label_relationship": Model(
        artists.label_relationships,
        key=(
            "artist_name",
            "label",
            "track_name",
            "track_uri",
            "release_date",
            "collaboration_count",
        ),
        order=("artist_name", "-release_date", "track_uri"),
    ),
    "top_artists_by_popularity": Model(
        artists.by_popularity,
        key=("artist_name",),
        order=("-avg_popularity", "artist_name"),
    ),
    "top_artists_by_track_count": Model(
        artists.most_prolific,
        key=("artist_name",),
        order=("-track_count", "artist_name"),
        reuses="top_artists_by_popularity",
    ),
}
