WITH split AS (
    SELECT file_name, line_no,
        ['Track URI', 'Track Name', 'Artist URI(s)', 'Artist Name(s)', 'Album URI', 'Album Name', 'Album Release Date',
         'Disc Number', 'Track Number', 'Track Duration (ms)', 'Explicit', 'Popularity', 'ISRC', 'Added By', 'Added At',
         'Artist Genres', 'Label', 'Copyrights'] AS expected,  -- an export's field names, in file order
        CASE WHEN regexp_full_match(line_text || ',', '(?:(?:"(?:[^"]|"")*"|[^,"][^,]*|),)+') THEN list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1),
            lambda field: translate(trim(CASE WHEN field[1] = '"' THEN field[2:-2] ELSE field END, ' '),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) END AS fields
    FROM export_lines
), compared AS (
    SELECT *, list_filter(expected, lambda name: NOT list_contains(fields, lower(name))) AS missing,
        list_filter(expected, lambda name, place:
            list_contains(fields, lower(name)) AND fields[place] IS DISTINCT FROM lower(name)) AS misplaced,
        row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place,
        count(*) OVER (PARTITION BY file_name) AS file_lines
    FROM split
), starts AS (
    SELECT *, fields IS NOT NULL AND len(missing) <= 9 AS is_header FROM compared WHERE is_header OR place = 1
)
SELECT file_name, line_no,
    CASE WHEN NOT is_header THEN 'no_header' WHEN len(missing) > 0 THEN 'missing_columns'
         WHEN len(misplaced) > 0 THEN 'misplaced_columns' WHEN len(fields) > 18 THEN 'extra_columns'
         ELSE 'ok' END AS verdict,
    CASE WHEN is_header THEN coalesce(array_to_string(missing, ', '), '') END AS missing_names,
    CASE WHEN is_header THEN coalesce(array_to_string(misplaced, ', '), '') END AS misplaced_names,
    CASE WHEN is_header THEN len(fields)::INTEGER END AS field_count,
    coalesce(lead(place) OVER (PARTITION BY file_name ORDER BY line_no), file_lines + 1) - place AS line_count
FROM starts
