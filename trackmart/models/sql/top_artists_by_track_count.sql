SELECT artist_name, track_count
FROM {{ top_artists_by_popularity }}
ORDER BY track_count DESC, artist_name
LIMIT 20
