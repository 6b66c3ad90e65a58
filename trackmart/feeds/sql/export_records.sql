-- Each accepted export record with its field values as `f` and its typed values.
WITH records AS (
    SELECT file_name, list_transform(raw_fields, lambda field:
        nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')) AS f
    FROM {{ judged_lines }}
    WHERE len(raw_fields) = 18
), texts AS (
    SELECT *,
        trim(f[7] || CASE length(f[7]) WHEN 4 THEN '-01-01' WHEN 7 THEN '-01' ELSE '' END, ' ') AS released,
        trim(f[15], ' ') AS added,
        TRY_CAST(regexp_replace(f[10], '[^0-9.]', '', 'g') AS DOUBLE) AS milliseconds
    FROM records
    WHERE f[1] IS DISTINCT FROM 'Track URI'
)
SELECT file_name, f,
    CASE WHEN regexp_full_match(released, '\d{4}-\d\d-\d\d') AND released NOT LIKE '0000%'
         THEN TRY_CAST(released AS DATE) END AS release_date,
    TRY_CAST(regexp_replace(f[8], '[^0-9]', '', 'g') AS INTEGER) AS disk_number,
    TRY_CAST(regexp_replace(f[9], '[^0-9]', '', 'g') AS INTEGER) AS track_number,
    CASE WHEN isfinite(milliseconds) THEN milliseconds / 60000 END AS duration_min,
    CASE f[11] WHEN 'true' THEN true WHEN 'false' THEN false END AS explicit,
    TRY_CAST(regexp_replace(f[12], '[^0-9]', '', 'g') AS INTEGER) AS popularity,
    TRY_CAST(CASE WHEN regexp_full_match(added, '\d{4}-\d\d-\d\d') THEN added || 'T00:00:00Z'
                  WHEN regexp_full_match(added, '\d{4}-\d\d-\d\d[T ][0-9:.]+') THEN added || 'Z'
                  WHEN regexp_full_match(added, '\d{4}-\d\d-\d\d[T ][0-9:.]+(Z|[+-][0-9:]+)') THEN added
             END AS TIMESTAMPTZ) AS added_at
FROM texts
