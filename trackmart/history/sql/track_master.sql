SELECT track_uri,
    first(track_name ORDER BY feed DESC, added_at DESC NULLS LAST, track_name)
        FILTER (WHERE track_name != '') AS track_name,
    first(artist_names ORDER BY feed DESC, added_at DESC NULLS LAST, artist_names)
        FILTER (WHERE artist_names != '') AS artist_names,
    first(artist_genres ORDER BY feed DESC, added_at DESC NULLS LAST, artist_genres)
        FILTER (WHERE artist_genres != '') AS artist_genres,
    first(album_uri ORDER BY feed DESC, added_at DESC NULLS LAST, album_uri)
        FILTER (WHERE album_uri != '') AS album_uri,
    first(label ORDER BY feed DESC, added_at DESC NULLS LAST, label)
        FILTER (WHERE label != '') AS label,
    first(isrc ORDER BY feed DESC, added_at DESC NULLS LAST, isrc)
        FILTER (WHERE isrc != '') AS isrc,
    first(release_date ORDER BY feed DESC, added_at DESC NULLS LAST, release_date)
        FILTER (WHERE release_date IS NOT NULL) AS release_date,
    first(popularity ORDER BY feed DESC, added_at DESC NULLS LAST, popularity)
        FILTER (WHERE popularity IS NOT NULL) AS popularity,
    min(added_at) AS first_added_at, count(*) AS row_count
FROM {{ feed_rows }}
WHERE track_uri IS NOT NULL
GROUP BY track_uri
