WITH kept AS {{ kept_pages }}, latest AS (
    SELECT playlist_id, max(polled_at) AS current_at FROM kept WHERE is_complete GROUP BY playlist_id
), judged AS (
    SELECT page_id, playlist_id, polled_at,
        CASE WHEN page_id NOT IN (SELECT page_id FROM {{ readable_pages }}) THEN 'unreadable'
             WHEN page_id NOT IN (SELECT page_id FROM kept) THEN 'superseded'
             WHEN polled_at = current_at THEN 'current'
             WHEN polled_at < current_at THEN 'expired'
             ELSE 'pending' END AS status
    FROM playlist_pages LEFT JOIN latest USING (playlist_id)
)
SELECT *, CASE WHEN status IN ('current', 'pending') THEN 'log' ELSE 'archive' END AS stored_in FROM judged
