WITH tags AS (SELECT artist_id, len(genres) AS n, unnest(genres) AS genre FROM {{ current_artists }}),
pairs AS (
    SELECT a.artist_id, b.artist_id AS similar_artist_id, count(*)::INTEGER AS shared_genres,
        count(*) / (a.n + b.n - count(*)) AS similarity
    FROM tags a JOIN tags b ON a.genre = b.genre AND a.artist_id != b.artist_id
    GROUP BY a.artist_id, b.artist_id, a.n, b.n
    HAVING similarity >= 0.5
)
SELECT artist_id, (row_number() OVER best)::INTEGER AS match_position,
    similar_artist_id, shared_genres, similarity
FROM pairs
WINDOW best AS (PARTITION BY artist_id ORDER BY similarity DESC, similar_artist_id)
QUALIFY match_position <= 5
