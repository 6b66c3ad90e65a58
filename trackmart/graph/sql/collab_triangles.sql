WITH links AS MATERIALIZED {{ artist_links }}, closed AS (
    SELECT a.artist, count(*) AS n
    FROM links a
    JOIN links b ON a.artist = b.artist AND a.partner < b.partner
    JOIN links c ON c.artist = a.partner AND c.partner = b.partner
    GROUP BY a.artist
)
SELECT artist AS artist_name, coalesce(degree, 0) AS collaborators, coalesce(n, 0) AS triangles,
    CASE WHEN degree >= 2 THEN triangles / (degree * (degree - 1) / 2) ELSE 0 END AS clustering
FROM (SELECT DISTINCT artist_name AS artist FROM {{ track_artists }})
LEFT JOIN (SELECT artist, count(*) AS degree FROM links GROUP BY artist) USING (artist)
LEFT JOIN closed USING (artist)
