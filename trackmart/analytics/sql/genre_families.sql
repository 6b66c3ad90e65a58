WITH tagged AS (
    SELECT DISTINCT track_uri, popularity,
        translate(genre, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS genre
    FROM {{ track_genres }}
), genres AS (
    SELECT genre, count(*) AS track_count FROM tagged GROUP BY genre
), placed AS (
    SELECT g.genre, arg_min(f.genre, length(f.genre)) AS family, g.track_count
    FROM genres g JOIN genres f ON ends_with(' ' || g.genre, ' ' || f.genre)
    GROUP BY g.genre, g.track_count
), families AS (
    SELECT family, count(*) AS family_tracks, avg(popularity) AS family_popularity
    FROM (SELECT DISTINCT family, track_uri, popularity FROM tagged JOIN placed USING (genre))
    GROUP BY family
)
SELECT genre, family, track_count, count(*) OVER (PARTITION BY family) AS family_genres, family_tracks,
    family_popularity
FROM placed JOIN families USING (family)
