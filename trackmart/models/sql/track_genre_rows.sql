SELECT track_uri, track_name, popularity, CAST(generate_subscripts(genres, 1) AS INTEGER) AS genre_position,
    CAST(len(genres) AS INTEGER) AS genre_count, unnest(genres) AS genre
FROM {{ feed_rows }}
WHERE feed = 'historic'
