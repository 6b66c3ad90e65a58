WITH album_tracks AS (
    SELECT album_uri, track_uri, min(release_date) AS released, bool_or(explicit) AS is_explicit,
        max(duration_min) FILTER (WHERE isfinite(duration_min)) AS duration,
        max(popularity) FILTER (WHERE popularity BETWEEN 0 AND 100) AS best
    FROM {{ feed_rows }}
    WHERE album_uri IS NOT NULL AND track_uri IS NOT NULL
    GROUP BY album_uri, track_uri
)
SELECT album_uri, min(released) AS release_date, count(*) AS track_count,
    count(*) FILTER (WHERE is_explicit) AS explicit_tracks, sum(duration) AS total_minutes,
    avg(best) AS avg_popularity, first(track_uri ORDER BY best DESC NULLS LAST, track_uri) AS top_track_uri
FROM album_tracks
GROUP BY album_uri
