WITH places AS (
    SELECT album_uri, disk_number, track_number, count(DISTINCT track_uri) AS tracks
    FROM {{ feed_rows }}
    WHERE album_uri IS NOT NULL AND track_uri IS NOT NULL AND disk_number > 0 AND track_number > 0
    GROUP BY ALL
)
SELECT album_uri, disk_number, max(track_number) AS last_place, max(track_number) - count(*) AS missing_places,
    count(*) FILTER (WHERE tracks > 1) AS contested_places
FROM places
GROUP BY album_uri, disk_number
HAVING missing_places > 0 OR contested_places > 0
