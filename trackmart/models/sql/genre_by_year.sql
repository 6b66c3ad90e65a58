SELECT year(release_date)::INTEGER AS release_year, genre, count(*) AS total_tracks,
    avg(popularity) AS avg_popularity
FROM {{ genre_mentions }}
WHERE release_date IS NOT NULL
GROUP BY ALL
