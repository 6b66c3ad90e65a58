SELECT page_id, item_index, playlist_id, track_uri,
    CASE WHEN NOT has_track THEN 'no_track'
         WHEN track_uri IS NULL THEN 'no_track_uri'
         WHEN coalesce(len(artist_ids), 0) = 0 OR list_count(artist_ids) < len(artist_ids) THEN 'no_artist_id'
         WHEN album_id IS NULL THEN 'no_album_id'
         WHEN track.external_ids.isrc IS NULL THEN 'no_isrc' END AS reason
FROM {{ page_items }}
WHERE reason IS NOT NULL
UNION ALL
SELECT page_id, NULL, playlist_id, NULL, 'unreadable'
FROM playlist_pages ANTI JOIN {{ readable_pages }} USING (page_id)
