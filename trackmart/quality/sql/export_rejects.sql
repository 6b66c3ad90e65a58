SELECT file_name, line_no,
    CASE WHEN len(raw_fields) = 18 THEN 'repaired' WHEN len(raw_fields) < 18 THEN 'too_few_fields'
         WHEN len(raw_fields) > 18 THEN 'too_many_fields' ELSE 'bad_quoting' END AS verdict,
    len(raw_fields)::INTEGER AS field_count, line_text
FROM {{ judged_lines }}
WHERE NOT is_intact
