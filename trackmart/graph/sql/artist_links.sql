-- The pairs of artists who share a track, in both directions.
SELECT DISTINCT artist_name AS artist, partner
FROM (SELECT artist_name, unnest(artists) AS partner FROM {{ track_artists }})
WHERE artist_name != partner
