SELECT artist_name, label, track_name, track_uri, release_date,
    (len(names) - 1)::INTEGER AS collaboration_count, count(*) AS track_count
FROM {{ artist_mentions }}
GROUP BY ALL
