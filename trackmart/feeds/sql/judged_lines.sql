-- Each non-blank export line with its raw fields, after the quote repair if it needs one.
WITH tested AS (
    SELECT *,
        regexp_full_match(line_text || ',', '(?:(?:"(?:[^"]|"")*"|[^,"][^,]*|),){18}') AS is_intact,
        array_to_string(list_transform(string_split(line_text, ','), lambda part:
            CASE WHEN length(part) <= 2 THEN part
                 ELSE part[1] || replace(part[2:-2], '"', '') || part[-1] END), ',') AS repaired
    FROM export_lines
    WHERE trim(line_text, ' ') != ''
), chosen AS (
    SELECT *, CASE WHEN is_intact THEN line_text ELSE repaired END || ',' AS closed FROM tested
)
SELECT file_name, line_no, line_text, is_intact,
    CASE WHEN regexp_full_match(closed, '(?:(?:"(?:[^"]|"")*"|[^,"][^,]*|),)+')
         THEN regexp_extract_all(closed, '("(?:[^"]|"")*"|[^,"][^,]*|),', 1) END AS raw_fields
FROM chosen
