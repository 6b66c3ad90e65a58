-- One row per track row and piece of its name list.
SELECT *, unnest(names) AS artist_name FROM {{ feed_rows }}
