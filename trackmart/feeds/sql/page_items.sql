-- Every item of every readable page.
WITH listed AS (
    SELECT page_id, playlist_id, polled_at, page_offset, unnest(items) AS item,
        CAST(unnest(range(len(items))) AS INTEGER) AS item_index
    FROM {{ readable_pages }}
), typed AS (
    SELECT *, from_json(json_extract(item, '$.track'), '{
        "uri": "VARCHAR", "name": "VARCHAR", "disc_number": "INTEGER", "track_number": "INTEGER",
        "duration_ms": "BIGINT", "explicit": "BOOLEAN", "popularity": "INTEGER",
        "artists": [{"id": "VARCHAR", "uri": "VARCHAR", "name": "VARCHAR"}],
        "album": {"id": "VARCHAR", "uri": "VARCHAR", "name": "VARCHAR", "release_date": "VARCHAR"},
        "external_ids": {"isrc": "VARCHAR"}}') AS track
    FROM listed
)
SELECT *, track.uri AS track_uri, track.album.id AS album_id, track.popularity AS popularity,
    list_transform(track.artists, lambda artist: artist.id) AS artist_ids,
    coalesce(json_type(item, '$.track') = 'OBJECT', false) AS has_track,
    json_extract_string(item, '$.added_by.id') AS added_by,
    TRY_CAST(json_extract_string(item, '$.added_at') AS TIMESTAMPTZ) AS added_at
FROM typed
