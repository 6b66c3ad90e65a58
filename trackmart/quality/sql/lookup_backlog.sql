WITH items AS (SELECT * FROM {{ page_items }})
SELECT kind, entity_id, count(DISTINCT track_uri) AS track_count, max(polled_at) AS last_polled_at
FROM (
    SELECT 'artist' AS kind, artist_id AS entity_id, track_uri, polled_at
    FROM (SELECT *, unnest(artist_ids) AS artist_id FROM items) ANTI JOIN artist_details USING (artist_id)
    UNION ALL
    SELECT 'album', album_id, track_uri, polled_at FROM items ANTI JOIN album_details USING (album_id)
)
WHERE entity_id IS NOT NULL
GROUP BY kind, entity_id
