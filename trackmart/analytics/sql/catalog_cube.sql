WITH facts AS (
    SELECT feed AS origin, coalesce((year(release_date) // 10 * 10)::VARCHAR, 'unknown') AS era,
        coalesce(explicit::VARCHAR, 'unknown') AS flag, track_uri, popularity
    FROM {{ feed_rows }}
)
SELECT coalesce(origin, 'all') AS feed, coalesce(era, 'all') AS decade, coalesce(flag, 'all') AS explicit_flag,
    count(*) AS row_count, count(DISTINCT track_uri) AS track_count,
    count(*) FILTER (WHERE popularity > 50) AS popular_rows, avg(popularity) AS avg_popularity
FROM facts
GROUP BY CUBE (origin, era, flag)
HAVING count(*) > 0
