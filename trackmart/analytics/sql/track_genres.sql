-- One row per track and genre.
SELECT *, unnest(genres) AS genre FROM {{ track_facts }}
