WITH contents AS (
    SELECT k.playlist_id, k.polled_at, list_distinct(list(track_uri)) AS uris
    FROM {{ kept_pages }} k LEFT JOIN {{ page_items }} USING (page_id)
    WHERE is_complete
    GROUP BY k.playlist_id, k.polled_at
), steps AS (
    SELECT *, lag(polled_at) OVER in_time AS previous_polled_at, lag(uris) OVER in_time AS previous_uris
    FROM contents
    WINDOW in_time AS (PARTITION BY playlist_id ORDER BY polled_at)
    QUALIFY previous_polled_at IS NOT NULL
)
SELECT playlist_id, polled_at, track_uri,
    CASE WHEN list_contains(uris, track_uri) THEN 'added' ELSE 'removed' END AS change_type, previous_polled_at
FROM (SELECT *, unnest(uris || previous_uris) AS track_uri FROM steps)
WHERE list_contains(uris, track_uri) != list_contains(previous_uris, track_uri)
