WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY track_uri) AS n
    FROM (SELECT DISTINCT playlist_id, track_uri FROM {{ page_items }} WHERE track_uri IS NOT NULL)
), pairs AS (
    SELECT a.track_uri, b.track_uri AS related_uri, count(*) AS shared_playlists,
        count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM members a JOIN members b ON a.playlist_id = b.playlist_id AND a.track_uri != b.track_uri
    GROUP BY a.track_uri, b.track_uri, a.n, b.n
    HAVING count(*) >= 2
)
SELECT track_uri,
    row_number() OVER (PARTITION BY track_uri ORDER BY jaccard DESC, shared_playlists DESC, related_uri)::INTEGER
        AS list_position,
    related_uri, shared_playlists, jaccard
FROM pairs
QUALIFY list_position <= 20
