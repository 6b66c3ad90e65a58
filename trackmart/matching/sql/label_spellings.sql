WITH counts AS (
    SELECT label, count(*) AS row_count, regexp_extract_all(lower(label), '[\p{L}\p{M}\p{Nd}]+') AS words
    FROM {{ feed_rows }}
    WHERE label IS NOT NULL
    GROUP BY label
), keyed AS (
    SELECT *, coalesce(array_to_string(CASE WHEN len(words) > 1 AND words[-1] IN ('inc', 'ltd', 'llc')
        THEN words[:-2] ELSE words END, ' '), '') AS label_key
    FROM counts
)
SELECT label, label_key,
    first(label) OVER (PARTITION BY label_key ORDER BY row_count DESC, label) AS preferred_label, row_count
FROM keyed
