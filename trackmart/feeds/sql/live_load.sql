WITH items AS (
    SELECT *, track.album.release_date
        || CASE length(track.album.release_date) WHEN 4 THEN '-01-01' WHEN 7 THEN '-01' ELSE '' END AS released
    FROM {{ page_items }} JOIN {{ current_pages }} USING (page_id)
    WHERE has_track
), item_genres AS (
    SELECT page_id, item_index, list_sort(list_distinct(flatten(list(genres)))) AS genres
    FROM (SELECT page_id, item_index, unnest(artist_ids) AS artist_id FROM items)
    JOIN {{ current_artists }} USING (artist_id)
    GROUP BY page_id, item_index
)
SELECT DISTINCT
    track.name AS track_name, track.track_number AS track_number, popularity,
    track.duration_ms / 60000 AS duration_min,
    coalesce(array_to_string(list_transform(track.artists, lambda a: a.name), ', '), '') AS artist_names,
    coalesce(array_to_string(list_transform(track.artists, lambda a: a.uri), ', '), '') AS artist_uri,
    coalesce(array_to_string(genres, ', '), '') AS artist_genres,
    CASE WHEN regexp_full_match(released, '\d{4}-\d\d-\d\d') AND released NOT LIKE '0000%'
         THEN TRY_CAST(released AS DATE) END AS release_date,
    track.disc_number AS disk_number, track.explicit AS explicit, track_uri, track.album.uri AS album_uri,
    track.album.name AS album_name, label, track.external_ids.isrc AS isrc,
    CASE WHEN len(albums.copyrights) = 0 THEN '' ELSE array_to_string(list_transform(albums.copyrights,
        lambda notice: coalesce(notice.type, '') || ' ' || coalesce(notice.text, '')), ', ') END AS copyrights,
    added_by, added_at
FROM items
LEFT JOIN item_genres USING (page_id, item_index)
LEFT JOIN {{ current_albums }} AS albums USING (album_id)
