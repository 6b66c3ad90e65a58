WITH careers AS (
    SELECT artist_name, count(*) AS track_count, count(*) FILTER (WHERE is_popular) AS popular_tracks,
        len(list_distinct(flatten(list(artists)))) - 1 AS collaborators,
        list_sort(list_distinct(list(release_year))) AS active
    FROM {{ track_artists }}
    GROUP BY artist_name
)
SELECT * EXCLUDE (active), len(active)::INTEGER AS active_years, active[1] AS first_year,
    active[-1] AS last_year,
    list_max(list_transform(range(1, len(active)), lambda i: active[i + 1] - active[i])) AS longest_pause
FROM careers
