WITH cells AS (
    SELECT feed, column_name, value, count(value) OVER (PARTITION BY feed, column_name, value) AS copies
    FROM {{ feed_rows }} UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        track_name, artist_names, artist_uri, artist_genres, track_uri, album_uri, album_name, label, isrc,
        copyrights, added_by))
)
SELECT feed, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (WHERE trim(value, ' ') = '') AS blank_count, count(DISTINCT value) AS distinct_count,
    max(length(value))::INTEGER AS max_length, first(value ORDER BY copies DESC, value) AS top_value,
    max(copies) AS top_count
FROM cells
GROUP BY feed, column_name
