SELECT genre, count(*) AS total_tracks, avg(popularity) AS avg_popularity
FROM {{ genre_mentions }}
GROUP BY ALL
