WITH items AS (
    SELECT * FROM {{ page_items }}
), mentioned AS (
    SELECT kind, entity_id, count(DISTINCT track_uri) AS track_count, max(polled_at) AS last_polled_at
    FROM (
        SELECT 'artist' AS kind, unnest(artist_ids) AS entity_id, track_uri, polled_at FROM items
        UNION ALL
        SELECT 'album', album_id, track_uri, polled_at FROM items
    )
    GROUP BY kind, entity_id
), answered AS (
    SELECT 'artist' AS kind, artist_id AS entity_id, max(fetched_at) AS last_fetched_at FROM artist_details GROUP BY ALL
    UNION ALL
    SELECT 'album', album_id, max(fetched_at) FROM album_details GROUP BY ALL
)
SELECT *, floor((floor(epoch(last_polled_at)) - floor(epoch(last_fetched_at))) / 86400)::BIGINT AS age_days
FROM mentioned JOIN answered USING (kind, entity_id)
WHERE age_days >= 30
