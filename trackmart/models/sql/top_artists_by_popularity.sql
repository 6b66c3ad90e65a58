SELECT artist_name, avg(popularity) AS avg_popularity, count(DISTINCT track_uri) AS track_count
FROM {{ artist_mentions }}
GROUP BY ALL
