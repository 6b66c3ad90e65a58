-- Each track's highest popularity at each poll time, beside its reading before.
SELECT track_uri, polled_at, max(popularity) AS popularity,
    lag(max(popularity)) OVER (PARTITION BY track_uri ORDER BY polled_at) AS previous_popularity
FROM {{ page_items }}
WHERE track_uri IS NOT NULL AND popularity IS NOT NULL
GROUP BY track_uri, polled_at
