SELECT year(release_date)::INTEGER AS release_year, count(*) AS total_tracks, avg(popularity) AS avg_popularity
FROM {{ feed_rows }}
GROUP BY ALL
