WITH named AS (
    SELECT 'music:artist:' || artist_id AS uri, artist_name FROM artist_details WHERE artist_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC, lookup_id DESC) = 1
)
SELECT track_uri, uri AS artist_uri, min(place)::INTEGER AS credit_position, artist_name
FROM (SELECT track_uri, unnest(uris) AS uri, generate_subscripts(uris, 1) AS place FROM {{ feed_rows }})
LEFT JOIN named USING (uri)
WHERE track_uri IS NOT NULL AND uri != ''
GROUP BY track_uri, uri, artist_name
