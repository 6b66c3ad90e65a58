WITH counts AS (
    SELECT names[1] AS artist_name, release_date, label, count(*) AS n
    FROM {{ feed_rows }}
    WHERE names[1] != '' AND release_date IS NOT NULL AND label != ''
    GROUP BY ALL
), releases AS (
    SELECT artist_name, release_date, first(label ORDER BY n DESC, label) AS to_label FROM counts GROUP BY ALL
)
SELECT artist_name, release_date, lag(to_label) OVER by_date AS from_label, to_label,
    lag(release_date) OVER by_date AS previous_release_date
FROM releases
WINDOW by_date AS (PARTITION BY artist_name ORDER BY release_date)
QUALIFY from_label != to_label
