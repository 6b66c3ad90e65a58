WITH notices AS (
    SELECT album_id, coalesce(notice.type, '') AS notice_type,
        regexp_replace(trim(notice.text, ' '), '^(©|℗|\(C\)|\(P\)) *', '') AS unsigned,
        regexp_matches(unsigned, '^[0-9]{4} ') AS is_dated,
        trim(CASE WHEN is_dated THEN unsigned[6:] ELSE unsigned END, ' ') AS holder,
        CASE WHEN is_dated THEN TRY_CAST(unsigned[1:4] AS INTEGER) END AS notice_year
    FROM (SELECT album_id, unnest(copyrights) AS notice FROM {{ current_albums }})
)
SELECT notice_type, holder, count(DISTINCT album_id) AS album_count,
    min(notice_year) AS first_year, max(notice_year) AS last_year
FROM notices
WHERE holder != ''
GROUP BY notice_type, holder
