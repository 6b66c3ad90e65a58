WITH tags AS (SELECT track_uri, genre, count(*) OVER (PARTITION BY genre) AS n FROM {{ track_genres }})
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS shared_tracks,
    count(*) / (a.n + b.n - count(*)) AS jaccard,
    count(*) * (SELECT count(DISTINCT track_uri) FROM tags) / (a.n * b.n) AS lift
FROM tags a JOIN tags b ON a.track_uri = b.track_uri AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.n, b.n
