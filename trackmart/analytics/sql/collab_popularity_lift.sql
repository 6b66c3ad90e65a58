SELECT artist_name,
    count(*) FILTER (WHERE len(artists) = 1) AS solo_tracks,
    count(*) FILTER (WHERE len(artists) > 1) AS shared_tracks,
    avg(popularity) FILTER (WHERE len(artists) = 1) AS solo_popularity,
    avg(popularity) FILTER (WHERE len(artists) > 1) AS shared_popularity,
    shared_popularity / nullif(solo_popularity, 0) AS lift
FROM {{ track_artists }}
WHERE popularity IS NOT NULL
GROUP BY artist_name
HAVING solo_tracks > 0 AND shared_tracks > 0
