SELECT polled_at, r.album_id, lookup_id, fetched_at, label
FROM (SELECT DISTINCT polled_at, album_id FROM {{ page_items }} WHERE album_id IS NOT NULL) r
LEFT JOIN album_details d
    ON d.album_id = r.album_id AND fetched_at >= polled_at AND fetched_at < polled_at + INTERVAL 1 HOUR
