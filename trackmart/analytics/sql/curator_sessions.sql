WITH additions AS (
    SELECT DISTINCT added_by, track_uri, added_at FROM {{ feed_rows }}
    WHERE added_by IS NOT NULL AND track_uri IS NOT NULL AND added_at IS NOT NULL
), paused AS (
    SELECT *, count(*) OVER (PARTITION BY added_by, added_at) AS batch,
        epoch_us(added_at) - lag(epoch_us(added_at)) OVER (PARTITION BY added_by ORDER BY added_at) AS pause
    FROM additions
), numbered AS (
    SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause > 1800000000)
        OVER (PARTITION BY added_by ORDER BY added_at) AS session_no
    FROM paused
)
SELECT added_by, session_no, min(added_at) AS started_at, max(added_at) AS ended_at, count(*) AS additions,
    count(DISTINCT track_uri) AS track_count, max(batch) AS largest_batch
FROM numbered
GROUP BY added_by, session_no
