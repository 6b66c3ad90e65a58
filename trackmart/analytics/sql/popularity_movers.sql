WITH seen AS (SELECT * FROM {{ popularity_readings }}), moves AS (
    SELECT a.polled_at, a.track_uri, b.popularity AS previous_popularity, a.popularity,
        CASE WHEN a.popularity > b.popularity THEN 'up' ELSE 'down' END AS direction,
        abs(a.popularity::BIGINT - b.popularity) AS distance
    FROM seen a JOIN seen b ON a.track_uri = b.track_uri AND a.polled_at = b.polled_at + INTERVAL 1 HOUR
    WHERE a.popularity != b.popularity
)
SELECT polled_at, direction, (row_number() OVER chart)::INTEGER AS chart_position,
    track_uri, previous_popularity, popularity
FROM moves
WINDOW chart AS (PARTITION BY polled_at, direction ORDER BY distance DESC, track_uri)
QUALIFY chart_position <= 20
