SELECT artist_id, lookup_id, fetched_at, artist_name,
    coalesce(array_to_string(artists.genres, ', '), '') AS genres, first_fetched_at
FROM {{ current_artists }} AS artists
