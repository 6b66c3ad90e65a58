"""Data quality checks for both track tables, passed as a single DataFrame with a `feed` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode, expr, lit

from trackmart.catalog import MAX_POPULARITY, filter_identified_tracks
from trackmart.functions.lists import piece_count
from trackmart.functions.times import utc_date
from trackmart.schemas import TRACK_COLUMNS

# Failure condition for each check. A row passes if the condition evaluates to null.
ROW_CHECKS = {
    "missing_track_uri": "coalesce(trim(track_uri), '') = ''",
    "missing_artists": "coalesce(trim(artist_names), '') = ''",
    "missing_genres": "coalesce(trim(artist_genres), '') = ''",
    "popularity_range": f"popularity NOT BETWEEN 0 AND {MAX_POPULARITY}",
    "duration_range": "NOT (duration_min > 0 AND duration_min < double('infinity'))",
    "isrc_format": "length(isrc) != 12 OR isrc NOT RLIKE '[A-Z]{2}[A-Z0-9]{3}[0-9]{7}'",
    "added_before_release": "added_on < release_date",
}
DUPLICATE_CHECK = "repeated_row"


def failing_rows(tracks: DataFrame) -> DataFrame:
    """Return each distinct row once per failed check, with `feed`, `check_name` and `failing_copies`."""
    failure_exprs = [
        f"'{name}', IF({condition}, copies, 0)"
        for name, condition in ROW_CHECKS.items()
    ]
    failure_exprs.append(f"'{DUPLICATE_CHECK}', copies - 1")
    return (
        tracks.groupBy("feed", *TRACK_COLUMNS)
        .agg(count("*").alias("copies"))
        .withColumn("added_on", utc_date("added_at"))
        .selectExpr(
            "feed",
            f"explode(map({', '.join(failure_exprs)})) AS (check_name, failing_copies)",
            *TRACK_COLUMNS,
        )
        .filter("failing_copies > 0")
    )


def summarize_checks(tracks: DataFrame, failures: DataFrame) -> DataFrame:
    """Count total and failing rows per feed and check, including empty feeds and checks with no failures."""
    checks = (
        tracks.selectExpr(
            "count_if(feed = 'live') AS live", "count_if(feed = 'historic') AS historic"
        )
        .unpivot([], ["live", "historic"], "feed", "total_rows")
        .withColumn("check_name", explode(lit([*ROW_CHECKS, DUPLICATE_CHECK])))
    )
    counts = failures.groupBy("feed", "check_name").agg(
        F.sum("failing_copies").alias("failing_rows")
    )
    return checks.join(counts, ["feed", "check_name"], "left").fillna(
        {"failing_rows": 0}
    )


def credit_list_mismatches(tracks: DataFrame) -> DataFrame:
    """Return pairs of artist name and URI lists that differ in length, with their row and track counts."""
    return (
        tracks.filter("artist_names IS NOT NULL AND artist_uri IS NOT NULL")
        .withColumns(
            {
                "name_count": piece_count("artist_names"),
                "uri_count": piece_count("artist_uri"),
            }
        )
        .filter("name_count != uri_count")
        .groupBy("artist_names", "artist_uri", "name_count", "uri_count")
        .agg(
            count("*").alias("row_count"),
            count_distinct("track_uri").alias("track_count"),
        )
    )


def tracklist_gaps(tracks: DataFrame) -> DataFrame:
    """Return discs with gaps below their highest known track number, or with multiple tracks sharing a number."""
    disc_key = ["album_uri", "disk_number"]
    return (
        filter_identified_tracks(tracks)
        .filter("album_uri IS NOT NULL AND disk_number > 0 AND track_number > 0")
        .groupBy(*disc_key, "track_number")
        .agg(expr("min(track_uri) != max(track_uri) AS is_contested"))
        .groupBy(*disc_key)
        .agg(
            expr("max(track_number) AS last_place"),
            expr("max(track_number) - count(*) AS missing_places"),
            expr("count_if(is_contested) AS contested_places"),
        )
        .filter("missing_places > 0 OR contested_places > 0")
    )


def reconcile_feeds(tracks: DataFrame) -> DataFrame:
    """Report which feeds contain each track and whether they agree on popularity, title and label.

    Instead of joining the feeds, this groups by title and label value to find which feeds use each one.
    That avoids comparing a track's variants pairwise or collecting them into arrays.
    """
    by_value = (
        filter_identified_tracks(tracks)
        .unpivot(
            ["track_uri", "feed", "popularity"],
            ["track_name", "label"],
            "field",
            "value",
        )
        .groupBy("track_uri", "field", "value")
        .agg(
            expr("count_if(feed = 'live') AS live"),
            expr("count_if(feed = 'historic') AS historic"),
            expr("max(popularity) FILTER (WHERE feed = 'live') AS live_popularity"),
            expr(
                "max(popularity) FILTER (WHERE feed = 'historic') AS historic_popularity"
            ),
        )
    )

    def build_agreement_sql(field: str) -> str:
        non_null_filter = f"FILTER (WHERE field = '{field}' AND value IS NOT NULL)"
        return f"""CASE WHEN any(live > 0) {non_null_filter} AND any(historic > 0) {non_null_filter}
                        THEN any(live > 0 AND historic > 0) {non_null_filter} END"""

    by_track = by_value.groupBy("track_uri").agg(
        expr("sum(live) FILTER (WHERE field = 'label') AS live_rows"),
        expr("sum(historic) FILTER (WHERE field = 'label') AS historic_rows"),
        expr("max(live_popularity) AS live_popularity"),
        expr("max(historic_popularity) AS historic_popularity"),
        expr(f"{build_agreement_sql('track_name')} AS title_agrees"),
        expr(f"{build_agreement_sql('label')} AS label_agrees"),
    )
    return by_track.selectExpr(
        "track_uri",
        """CASE WHEN historic_rows = 0 THEN 'live_only' WHEN live_rows = 0 THEN 'historic_only'
                ELSE 'both' END AS presence""",
        "live_rows",
        "historic_rows",
        "live_popularity",
        "historic_popularity",
        "bigint(live_popularity) - historic_popularity AS popularity_change",
        "title_agrees",
        "label_agrees",
    )
