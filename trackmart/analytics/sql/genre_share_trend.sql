WITH dated AS (SELECT * FROM {{ track_genres }} WHERE release_year IS NOT NULL),
totals AS (SELECT release_year, count(DISTINCT track_uri) AS n FROM dated GROUP BY release_year),
shares AS (
    SELECT genre, release_year, count(*) AS track_count, count(*) / n AS year_share
    FROM dated JOIN totals USING (release_year)
    GROUP BY genre, release_year, n
)
SELECT s.*, CASE WHEN t.n IS NOT NULL THEN coalesce(p.year_share, 0) END AS previous_share,
    (sum(s.track_count) OVER (PARTITION BY s.genre ORDER BY s.release_year))::BIGINT AS cumulative_tracks
FROM shares s
LEFT JOIN shares p ON p.genre = s.genre AND p.release_year = s.release_year - 1
LEFT JOIN totals t ON t.release_year = s.release_year - 1
