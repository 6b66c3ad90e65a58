-- The rows of both track tables, with their feed and the trimmed pieces of their lists.
SELECT *,
    list_transform(string_split(artist_names, ','), lambda piece: trim(piece, ' ')) AS names,
    list_transform(string_split(artist_uri, ','), lambda piece: trim(piece, ' ')) AS uris,
    list_transform(string_split(artist_genres, ','), lambda piece: trim(piece, ' ')) AS genres
FROM (
    SELECT *, 'live' AS feed FROM live_tracks
    UNION ALL BY NAME
    SELECT *, 'historic' AS feed FROM historic_tracks
)
