WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY playlist_id) AS n
    FROM (SELECT DISTINCT playlist_id, track_uri FROM {{ page_items }} WHERE track_uri IS NOT NULL)
    QUALIFY n >= 5
)
SELECT a.playlist_id AS playlist_a, b.playlist_id AS playlist_b, count(*) AS shared_tracks,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM members a JOIN members b ON a.track_uri = b.track_uri AND a.playlist_id < b.playlist_id
GROUP BY a.playlist_id, b.playlist_id, a.n, b.n
HAVING jaccard >= 0.5
