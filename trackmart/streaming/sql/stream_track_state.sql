SELECT track_uri, min(polled_at) AS first_seen, max(polled_at) AS last_seen,
    count(DISTINCT playlist_id) AS playlist_count,
    first(popularity ORDER BY polled_at DESC, popularity DESC)
        FILTER (WHERE popularity IS NOT NULL) AS latest_popularity,
    max(popularity) AS peak_popularity,
    first(polled_at ORDER BY popularity DESC, polled_at) FILTER (WHERE popularity IS NOT NULL) AS peak_at
FROM {{ page_items }}
WHERE track_uri IS NOT NULL
GROUP BY track_uri
