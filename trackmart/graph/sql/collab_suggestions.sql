WITH links AS MATERIALIZED {{ artist_links }}, candidates AS (
    SELECT a.artist, b.partner, count(*) AS n
    FROM links a JOIN links b ON a.partner = b.artist AND a.artist != b.partner
    GROUP BY a.artist, b.partner
    HAVING n >= 2
)
SELECT artist AS artist_name,
    (row_number() OVER (PARTITION BY artist ORDER BY n DESC, partner))::INTEGER AS match_position,
    partner AS suggested_artist, n AS common_collaborators
FROM candidates ANTI JOIN links USING (artist, partner)
QUALIFY match_position <= 5
