SELECT artist_names, artist_uri, len(names)::INTEGER AS name_count, len(uris)::INTEGER AS uri_count,
    count(*) AS row_count, count(DISTINCT track_uri) AS track_count
FROM {{ feed_rows }}
WHERE len(names) != len(uris)
GROUP BY ALL
