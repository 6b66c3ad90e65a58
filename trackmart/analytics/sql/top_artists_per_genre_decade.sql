WITH counts AS (
    SELECT genre, release_year // 10 * 10 AS decade, artist_name, count(*) AS track_count
    FROM (SELECT *, unnest(artists) AS artist_name FROM {{ track_genres }})
    WHERE release_year IS NOT NULL
    GROUP BY ALL
)
SELECT genre, decade, (row_number() OVER chart)::INTEGER AS chart_position, artist_name, track_count
FROM counts
WINDOW chart AS (PARTITION BY genre, decade ORDER BY track_count DESC, artist_name)
QUALIFY chart_position <= 20
