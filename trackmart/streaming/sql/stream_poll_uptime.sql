WITH polls AS (
    SELECT playlist_id, polled_at, count(*) AS n,
        count(*) FILTER (WHERE landed_at > polled_at + INTERVAL 1 HOUR) AS late,
        polled_at - INTERVAL 1 HOUR > lag(polled_at) OVER (PARTITION BY playlist_id ORDER BY polled_at) AS gap
    FROM {{ readable_pages }}
    GROUP BY playlist_id, polled_at
), numbered AS (
    SELECT *, count(*) FILTER (WHERE gap) OVER (PARTITION BY playlist_id ORDER BY polled_at) AS stretch
    FROM polls
)
SELECT playlist_id, min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at, count(*) AS polls,
    sum(n)::BIGINT AS page_count, sum(late)::BIGINT AS late_pages
FROM numbered
GROUP BY playlist_id, stretch
