SELECT DISTINCT playlist_id, track_uri, added_by, added_at FROM {{ page_items }} WHERE track_uri IS NOT NULL
