WITH feeds AS (
    SELECT feed, coalesce(sum(copies), 0)::BIGINT AS total_rows,
        sum(copies) FILTER (WHERE track_uri IS NULL OR trim(track_uri, ' ') = '') AS missing_track_uri,
        sum(copies) FILTER (WHERE artist_names IS NULL OR trim(artist_names, ' ') = '') AS missing_artists,
        sum(copies) FILTER (WHERE artist_genres IS NULL OR trim(artist_genres, ' ') = '') AS missing_genres,
        sum(copies) FILTER (WHERE popularity < 0 OR popularity > 100) AS popularity_range,
        sum(copies) FILTER (WHERE NOT isfinite(duration_min) OR duration_min <= 0) AS duration_range,
        sum(copies) FILTER (WHERE NOT regexp_full_match(isrc, '[A-Z]{2}[A-Z0-9]{3}[0-9]{7}')) AS isrc_format,
        sum(copies) FILTER (WHERE make_timestamp(epoch_us(added_at)) < release_date) AS added_before_release,
        sum(copies - 1) AS repeated_row
    FROM (VALUES ('live'), ('historic')) AS known (feed)
    LEFT JOIN (SELECT *, count(*) AS copies FROM {{ feed_rows }} GROUP BY ALL) USING (feed)
    GROUP BY feed
)
SELECT feed, check_name, total_rows, coalesce(failing, 0)::BIGINT AS failing_rows
FROM feeds UNPIVOT INCLUDE NULLS (failing FOR check_name IN (missing_track_uri, missing_artists,
    missing_genres, popularity_range, duration_range, isrc_format, added_before_release, repeated_row))
