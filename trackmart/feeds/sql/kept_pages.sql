-- The last readable response for each offset of each poll, and whether that poll is complete.
WITH kept AS (
    SELECT page_id, playlist_id, polled_at, page_offset, len(items) AS item_count
    FROM {{ readable_pages }}
    QUALIFY row_number() OVER (PARTITION BY playlist_id, polled_at, page_offset ORDER BY page_id DESC) = 1
), polls AS (
    SELECT playlist_id, polled_at,
        list(page_offset::BIGINT ORDER BY page_offset) = range(0, count(*) * 100, 100)
            AND arg_max(item_count, page_offset) = 0 AS is_complete
    FROM kept
    GROUP BY playlist_id, polled_at
)
SELECT * FROM kept JOIN polls USING (playlist_id, polled_at)
