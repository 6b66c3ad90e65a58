WITH months AS (
    SELECT DISTINCT added_by, date_trunc('month', added_at AT TIME ZONE 'UTC')::DATE AS active_month
    FROM {{ feed_rows }}
    WHERE added_by IS NOT NULL AND added_at IS NOT NULL
), cohorts AS (
    SELECT added_by, min(active_month) AS cohort_month, count(*) OVER (PARTITION BY min(active_month)) AS cohort_size
    FROM months
    GROUP BY added_by
)
SELECT cohort_month, date_diff('month', cohort_month, active_month)::INTEGER AS months_later,
    count(*) AS active_curators, cohort_size, count(*) / cohort_size AS retention
FROM months JOIN cohorts USING (added_by)
GROUP BY cohort_month, active_month, cohort_size
