-- Each artist's latest lookup, with its genres as a sorted set.
SELECT * EXCLUDE (genres), list_sort(list_distinct(coalesce(genres, []))) AS genres,
    min(fetched_at) OVER (PARTITION BY artist_id) AS first_fetched_at
FROM artist_details
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC, lookup_id DESC) = 1
