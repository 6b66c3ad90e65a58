WITH ages AS (
    SELECT make_timestamp(epoch_us(added_at))::DATE AS added_on, (added_on - release_date)::INTEGER AS age
    FROM {{ feed_rows }}
    WHERE added_at IS NOT NULL AND release_date IS NOT NULL
)
SELECT date_trunc('month', added_on)::DATE AS added_month, count(*) AS additions,
    count(*) FILTER (WHERE age < 0) AS before_release, avg(age) AS avg_age_days,
    list(age ORDER BY age)[(count(*) + 1) // 2] AS median_age_days,
    list(age ORDER BY age)[(9 * count(*) + 9) // 10] AS p90_age_days
FROM ages
GROUP BY added_month
