WITH tracks AS (SELECT polled_at, json_extract(item, '$.track') AS fields FROM {{ page_items }} WHERE has_track)
SELECT field_name,
    field_name IN ('uri', 'name', 'artists', 'album', 'disc_number', 'track_number', 'duration_ms',
        'explicit', 'popularity', 'external_ids') AS is_declared,
    count(*) AS present_count, count(*) FILTER (WHERE kind = 'NULL') AS null_count,
    (SELECT count(*) FROM tracks) - count(*) AS absent_count,
    min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at
FROM (
    SELECT polled_at, unnest(json_keys(fields)) AS field_name, unnest(json_type(fields, '$.*')) AS kind
    FROM tracks
)
GROUP BY field_name
