WITH halves AS (
    SELECT * FROM export_lines
    WHERE NOT regexp_full_match(line_text || ',', '(?:(?:"(?:[^"]|"")*"|[^,"][^,]*|),){18}')
), pairs AS (
    SELECT a.file_name, a.line_no, a.line_text || chr(10) || b.line_text || ',' AS closed,
        regexp_extract_all(closed, '("(?:[^"]|"")*"|[^,"][^,]*|),', 1) AS raw_fields
    FROM halves a JOIN halves b ON a.file_name = b.file_name AND a.line_no + 1 = b.line_no
), records AS (
    SELECT file_name, line_no,
        list_position(list_transform(raw_fields, lambda field:
            field[1] = '"' AND contains(field, chr(10))), true) AS place,
        list_transform(raw_fields, lambda field:
            CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END) AS f
    FROM pairs
    WHERE regexp_full_match(closed, '(?:(?:"(?:[^"]|"")*"|[^,"][^,]*|),){18}')
)
SELECT file_name, line_no, nullif(trim(f[1], ' '), '') AS track_uri, place::INTEGER AS broken_field,
    f[place] AS field_text
FROM records
WHERE place > 0
