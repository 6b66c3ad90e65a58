SELECT genre, artist_name, track_name, avg(popularity) AS genre_popularity, max(popularity) AS track_popularity
FROM {{ genre_artist }}
GROUP BY ALL
