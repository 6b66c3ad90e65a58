WITH worded AS (
    SELECT *, regexp_extract_all(lower(label), '[\p{L}\p{M}\p{Nd}]+') AS words FROM album_details
), kept AS (
    SELECT album_id, fetched_at, array_to_string(CASE WHEN len(words) > 1 AND words[-1] IN ('inc', 'ltd', 'llc')
        THEN words[:-2] ELSE words END, ' ') AS to_label_key
    FROM worded
    WHERE len(words) > 0
    QUALIFY row_number() OVER (PARTITION BY album_id, fetched_at ORDER BY lookup_id DESC) = 1
), steps AS (
    SELECT *, lag(to_label_key) OVER (PARTITION BY album_id ORDER BY fetched_at) AS from_label_key FROM kept
)
SELECT from_label_key, to_label_key, count(DISTINCT album_id) AS album_count,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM steps
WHERE from_label_key != to_label_key
GROUP BY from_label_key, to_label_key
