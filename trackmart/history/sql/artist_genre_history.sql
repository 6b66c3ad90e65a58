WITH kept AS (
    SELECT artist_id, fetched_at,
        coalesce(array_to_string(list_sort(list_distinct(genres)), ', '), '') AS listed
    FROM artist_details
    QUALIFY row_number() OVER (PARTITION BY artist_id, fetched_at ORDER BY lookup_id DESC) = 1
), changes AS (
    SELECT * FROM kept
    QUALIFY listed IS DISTINCT FROM lag(listed) OVER (PARTITION BY artist_id ORDER BY fetched_at)
)
SELECT artist_id, (row_number() OVER in_time)::INTEGER AS version_no, listed AS genres,
    fetched_at AS valid_from, lead(fetched_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY artist_id ORDER BY fetched_at)
