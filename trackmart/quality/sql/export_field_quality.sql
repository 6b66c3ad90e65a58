SELECT file_name, field_name, count(*) AS records,
    count(*) FILTER (WHERE raw IS NULL) AS empty_count,
    count(*) FILTER (WHERE raw IS NOT NULL AND is_lost) AS invalid_count,
    count(*) FILTER (WHERE NOT is_lost AND is_altered) AS altered_count
FROM {{ export_records }}, LATERAL (VALUES
    ('release_date', f[7], release_date IS NULL, length(f[7]) IN (4, 7)),
    ('disk_number', f[8], disk_number IS NULL, regexp_matches(f[8], '[^0-9]')),
    ('track_number', f[9], track_number IS NULL, regexp_matches(f[9], '[^0-9]')),
    ('duration_min', f[10], duration_min IS NULL, regexp_matches(f[10], '[^0-9.]')),
    ('explicit', f[11], explicit IS NULL, false),
    ('popularity', f[12], popularity IS NULL, regexp_matches(f[12], '[^0-9]')),
    ('added_at', f[15], added_at IS NULL, false)
) AS fields (field_name, raw, is_lost, is_altered)
GROUP BY file_name, field_name
