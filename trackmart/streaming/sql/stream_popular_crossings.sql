SELECT track_uri, polled_at, CASE WHEN popularity > 50 THEN 'entered' ELSE 'left' END AS direction,
    previous_popularity, popularity
FROM {{ popularity_readings }}
WHERE (popularity > 50) != (previous_popularity > 50)
