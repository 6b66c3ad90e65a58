SELECT genre,
    (row_number() OVER (PARTITION BY genre ORDER BY popularity DESC, track_uri))::INTEGER AS chart_position,
    track_uri, track_name, popularity
FROM {{ track_genres }}
WHERE popularity IS NOT NULL
QUALIFY chart_position <= 20
