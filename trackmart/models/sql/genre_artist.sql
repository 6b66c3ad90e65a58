SELECT genre, unnest(names) AS artist_name, track_name, popularity FROM {{ genre_mentions }}
