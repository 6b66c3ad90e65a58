WITH live_tracks AS {{ live_load }}
SELECT * FROM {{ genre_by_year }}
