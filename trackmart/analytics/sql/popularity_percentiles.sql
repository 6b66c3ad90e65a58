SELECT track_uri, release_year, popularity,
    rank() OVER (PARTITION BY release_year ORDER BY popularity DESC) AS year_rank,
    cume_dist() OVER (PARTITION BY release_year ORDER BY popularity) AS year_percentile
FROM {{ track_facts }}
WHERE popularity IS NOT NULL AND release_year IS NOT NULL
