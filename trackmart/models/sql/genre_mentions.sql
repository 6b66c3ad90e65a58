-- One row per track row and piece of its genre list.
SELECT *, unnest(genres) AS genre FROM {{ feed_rows }}
