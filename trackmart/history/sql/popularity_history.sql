WITH seen AS (SELECT * FROM {{ popularity_readings }}), runs AS (
    SELECT track_uri, polled_at AS valid_from,
        lead(polled_at) OVER (PARTITION BY track_uri ORDER BY polled_at) AS valid_to, popularity
    FROM seen
    WHERE popularity IS DISTINCT FROM previous_popularity
)
SELECT runs.*, count(*) AS readings
FROM runs JOIN seen ON seen.track_uri = runs.track_uri
WHERE polled_at >= valid_from AND (valid_to IS NULL OR polled_at < valid_to)
GROUP BY ALL
