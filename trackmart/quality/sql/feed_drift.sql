WITH bucketed AS (
    SELECT feed, unnest(['popularity', 'duration_min', 'release_decade', 'lineup_size', 'explicit']) AS measure,
        unnest([
            CASE WHEN popularity BETWEEN 0 AND 100 THEN popularity // 10 * 10 END,
            CASE WHEN isfinite(duration_min) AND duration_min >= 0 THEN try_cast(floor(duration_min) AS INTEGER) END,
            year(release_date) // 10 * 10,
            len(names),
            explicit::INTEGER
        ])::INTEGER AS bucket
    FROM {{ feed_rows }}
), counts AS (
    SELECT measure, bucket, count(*) FILTER (WHERE feed = 'live') AS live_rows,
        count(*) FILTER (WHERE feed = 'historic') AS historic_rows
    FROM bucketed
    GROUP BY measure, bucket
), shares AS (
    SELECT *, (2 * live_rows + 1) / sum(2 * live_rows + 1) OVER (PARTITION BY measure) AS live,
        (2 * historic_rows + 1) / sum(2 * historic_rows + 1) OVER (PARTITION BY measure) AS historic
    FROM counts
)
SELECT measure, bucket, live_rows, historic_rows, (live - historic) * ln(live / historic) AS contribution,
    sum(contribution) OVER (PARTITION BY measure) AS stability_index
FROM shares
