"""Page log retention: archive the pages that no load will read again."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from trackmart.feeds.pages import (
    PAGE_KEY,
    POLL_KEY,
    count_page_items,
    get_latest_complete_polls,
)
from trackmart.operators.joins import semi_join_log, skew_join
from trackmart.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from trackmart.sources.tables import Table


def classify_pages(pages: DataFrame) -> DataFrame:
    """Return each page's ID, poll key and `status`. Bodies are partially parsed once and never shuffled.

    A valid page that is not 'superseded' by a later response is 'current' in its playlist's latest complete
    poll, 'expired' before that poll, and 'pending' after it or if no poll is complete.
    """
    responses = materialize(count_page_items(pages))
    valid_pages = responses.filter("item_count IS NOT NULL")
    latest_ids = valid_pages.groupBy(*PAGE_KEY).agg(F.max("page_id").alias("kept_id"))
    latest_polls = get_latest_complete_polls(valid_pages).withColumnRenamed(
        "polled_at", "current_at"
    )
    return skew_join(
        skew_join(responses, latest_ids, PAGE_KEY, "left"),
        latest_polls,
        ["playlist_id"],
        "left",
    ).select(
        "page_id",
        *POLL_KEY,
        expr("""CASE WHEN item_count IS NULL THEN 'unreadable'
                    WHEN page_id < kept_id THEN 'superseded'
                    WHEN polled_at = current_at THEN 'current'
                    WHEN polled_at < current_at THEN 'expired'
                    ELSE 'pending' END AS status"""),
    )


def archive_obsolete_pages(page_log: Table, archive: Table) -> DataFrame:
    """Archive all but the current and pending pages, and return the `classify_pages` result with `stored_in`.

    The archive is committed before the log, so a failure in between leaves pages in both tables but never
    loses any. The next run removes already archived pages from the log without archiving them again.
    """
    pages = page_log.read()
    if not archive.exists():
        archive.replace(pages.limit(0))
    archived_ids = archive.read().selectExpr("page_id", "true AS archived")
    stored_in = expr(
        "IF(status IN ('current', 'pending') AND archived IS NULL, 'log', 'archive')"
    )
    should_remove = col("stored_in") == "archive"
    should_archive = should_remove & col("archived").isNull()
    with scratch_scope(keep_last=True):
        classified, metrics = materialize_with_metrics(
            classify_pages(pages)
            .join(archived_ids, "page_id", "left")
            .withColumn("stored_in", stored_in),
            leaving=count_if(should_remove),
            new=count_if(should_archive),
        )
    with scratch_scope():
        if metrics["new"]:
            archive.log(
                semi_join_log(
                    pages, classified.filter(should_archive), "page_id", "polled_at"
                )
            )
        if metrics["leaving"]:
            page_log.replace(
                semi_join_log(
                    pages, classified.filter(~should_remove), "page_id", "polled_at"
                )
            )
    return classified.drop("archived")
