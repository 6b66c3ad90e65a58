WITH lineups AS (
    SELECT artist_uri, array_to_string(list_sort(list_distinct(flatten(list(genres)))), ', ') AS new_genres
    FROM (SELECT DISTINCT artist_uri, trim(unnest(string_split(artist_uri, ',')), ' ') AS piece FROM historic_tracks)
    JOIN {{ current_artists }} ON piece = 'music:artist:' || artist_id
    GROUP BY artist_uri
), albums AS (
    SELECT 'music:album:' || album_id AS album_uri, label AS new_label,
        array_to_string(list_transform(copyrights, lambda notice: concat(notice.type, ' ', notice.text)), ', ')
            AS new_copyrights
    FROM {{ current_albums }}
), offered AS (
    SELECT *,
        coalesce(trim(artist_genres, ' '), '') = '' AND coalesce(trim(new_genres, ' '), '') != '' AS fills_genres,
        coalesce(trim(label, ' '), '') = '' AND coalesce(trim(new_label, ' '), '') != '' AS fills_label,
        coalesce(trim(copyrights, ' '), '') = '' AND coalesce(trim(new_copyrights, ' '), '') != '' AS fills_copyrights
    FROM historic_tracks LEFT JOIN lineups USING (artist_uri) LEFT JOIN albums USING (album_uri)
)
SELECT track_name, track_number, popularity, duration_min, artist_names, artist_uri,
    if(fills_genres, new_genres, artist_genres) AS artist_genres, release_date, disk_number, explicit, track_uri,
    album_uri, album_name, if(fills_label, new_label, label) AS label, isrc,
    if(fills_copyrights, new_copyrights, copyrights) AS copyrights, added_by, added_at,
    fills_genres::INTEGER + fills_label::INTEGER + fills_copyrights::INTEGER AS filled_count
FROM offered
