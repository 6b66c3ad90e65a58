WITH tracks AS (
    SELECT to_timestamp(floor(epoch(polled_at) / 3600) * 3600) AS hour_start, track_uri,
        max(popularity) AS best, flatten(list(artist_ids)) AS credited
    FROM {{ page_items }}
    WHERE track_uri IS NOT NULL
    GROUP BY hour_start, track_uri
), tags AS (
    SELECT DISTINCT hour_start, track_uri, best, unnest(genres) AS genre
    FROM (SELECT *, unnest(credited) AS artist_id FROM tracks) JOIN {{ current_artists }} USING (artist_id)
)
SELECT hour_start, genre, count(*) AS track_count, avg(best) AS avg_popularity FROM tags GROUP BY ALL
