WITH entries AS (
    SELECT * FROM {{ page_items }} JOIN {{ current_pages }} USING (page_id) WHERE has_track
), favourites AS (
    SELECT playlist_id, genre, count(*) AS genre_entries
    FROM (
        SELECT playlist_id, unnest(genres) AS genre
        FROM entries JOIN {{ current_artists }} ON artist_id = artist_ids[1]
    )
    GROUP BY playlist_id, genre
    QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY count(*) DESC, genre) = 1
)
SELECT playlist_id, polled_at, count(*) AS entries, count(DISTINCT track_uri) AS track_count,
    sum(track.duration_ms) / 60000 AS total_minutes, avg(popularity) AS avg_popularity,
    count(*) FILTER (WHERE track.explicit) AS explicit_entries,
    genre AS top_genre, coalesce(genre_entries, 0) AS top_genre_entries
FROM entries LEFT JOIN favourites USING (playlist_id)
GROUP BY playlist_id, polled_at, genre, genre_entries
