SELECT label, count(*) AS total_tracks, avg(popularity) AS avg_popularity
FROM {{ feed_rows }}
WHERE label IS NOT NULL
GROUP BY ALL
ORDER BY total_tracks DESC, label
LIMIT 20
