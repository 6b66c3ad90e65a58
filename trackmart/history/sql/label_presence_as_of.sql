WITH items AS (
    SELECT polled_at, playlist_id, track_uri, album_id FROM {{ page_items }} WHERE track_uri IS NOT NULL
), labels AS (
    SELECT album_id, polled_at, label
    FROM (SELECT DISTINCT album_id, polled_at FROM items) JOIN album_details USING (album_id)
    WHERE fetched_at < polled_at + INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY album_id, polled_at ORDER BY fetched_at DESC, lookup_id DESC) = 1
)
SELECT polled_at, label, count(DISTINCT track_uri) AS track_count, count(DISTINCT playlist_id) AS playlist_count
FROM items LEFT JOIN labels USING (album_id, polled_at)
GROUP BY polled_at, label
