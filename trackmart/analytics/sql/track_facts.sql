-- One row per track, with the sets of its non-empty genres and artist names.
SELECT track_uri, max(popularity) FILTER (WHERE popularity BETWEEN 0 AND 100) AS popularity,
    bool_or(popularity > 50) AS is_popular, year(min(release_date))::INTEGER AS release_year,
    min(track_name) AS track_name,
    list_filter(list_distinct(flatten(list(genres))), lambda piece: piece != '') AS genres,
    list_filter(list_distinct(flatten(list(names))), lambda piece: piece != '') AS artists
FROM {{ feed_rows }}
WHERE track_uri IS NOT NULL
GROUP BY track_uri
