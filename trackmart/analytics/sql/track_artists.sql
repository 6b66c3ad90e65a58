-- One row per track and artist name.
SELECT *, unnest(artists) AS artist_name FROM {{ track_facts }}
