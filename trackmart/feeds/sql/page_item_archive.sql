SELECT playlist_id, polled_at, page_offset, item_index, track_uri, track.name AS track_name,
    coalesce(array_to_string(items.artist_ids, ', '), '') AS artist_ids, album_id,
    track.external_ids.isrc AS isrc, track.duration_ms AS duration_ms, popularity, added_by, added_at
FROM {{ page_items }} AS items
WHERE page_id IN (SELECT page_id FROM {{ kept_pages }})
