WITH daily AS (
    SELECT track_uri, make_timestamp(epoch_us(added_at))::DATE AS added_on, count(*) AS additions
    FROM (SELECT DISTINCT track_uri, added_by, added_at FROM {{ feed_rows }})
    WHERE track_uri IS NOT NULL AND added_at IS NOT NULL
    GROUP BY ALL
)
SELECT d.track_uri, d.added_on, d.additions,
    sum(CASE WHEN d.added_on - e.added_on < 28 THEN e.additions ELSE 0 END)::BIGINT AS last_28_days,
    sum(CASE WHEN d.added_on - e.added_on >= 28 THEN e.additions ELSE 0 END)::BIGINT AS previous_28_days
FROM daily d JOIN daily e ON d.track_uri = e.track_uri AND d.added_on - e.added_on BETWEEN 0 AND 55
GROUP BY ALL
