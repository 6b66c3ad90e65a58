WITH credits AS (SELECT DISTINCT track_uri, track_name, artist_name FROM {{ artist_mentions }}),
lineups AS (SELECT track_uri, list(DISTINCT artist_name) AS lineup FROM credits GROUP BY track_uri)
SELECT artist_name AS artist_a, artist_b, count(DISTINCT track_uri) AS collaboration_count,
    string_agg(DISTINCT track_name, ', ' ORDER BY track_name) AS track_names
FROM (SELECT *, unnest(lineup) AS artist_b FROM credits JOIN lineups USING (track_uri))
WHERE artist_name < artist_b
GROUP BY ALL
