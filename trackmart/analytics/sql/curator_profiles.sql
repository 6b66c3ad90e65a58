WITH additions AS (
    SELECT track_uri, added_by, added_at, added_at = min(added_at) OVER (PARTITION BY track_uri) AS is_first
    FROM {{ feed_rows }}
    WHERE track_uri IS NOT NULL
), favourites AS (
    SELECT added_by, genre, count(DISTINCT track_uri) AS n
    FROM additions JOIN {{ track_genres }} USING (track_uri)
    GROUP BY added_by, genre
    QUALIFY row_number() OVER (PARTITION BY added_by ORDER BY n DESC, genre) = 1
)
SELECT added_by, count(DISTINCT track_uri) AS track_count, genre AS top_genre, coalesce(n, 0) AS top_genre_tracks,
    count(DISTINCT track_uri) FILTER (WHERE is_first) AS first_finds, max(added_at) AS last_added_at
FROM additions LEFT JOIN favourites USING (added_by)
WHERE added_by IS NOT NULL
GROUP BY added_by, genre, n
