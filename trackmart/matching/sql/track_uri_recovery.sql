WITH origins AS (
    SELECT 'live' AS origin, * FROM live_tracks
    UNION ALL BY NAME SELECT 'historic' AS origin, * FROM historic_tracks
    UNION ALL BY NAME SELECT 'polled' AS origin, * FROM {{ live_load }}
), marked AS MATERIALIZED (
    SELECT *, upper(translate(isrc, '- ', '')) AS code,
        list_transform([track_name, album_name, string_split(artist_names, ',')[1]], lambda name: coalesce(
            translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')) AS title
    FROM origins
), known AS (
    SELECT * FROM marked WHERE starts_with(track_uri, 'music:track:')
), compared AS (
    SELECT *,
        (SELECT list(DISTINCT k.track_uri) FROM known k WHERE k.album_uri = u.album_uri AND k.album_uri != ''
            AND k.disk_number = u.disk_number AND k.track_number = u.track_number) AS by_place,
        (SELECT list(DISTINCT k.track_uri) FROM known k
            WHERE k.code = u.code AND regexp_full_match(k.code, '[A-Z0-9]{12}')) AS by_code,
        (SELECT list(DISTINCT k.track_uri) FROM known k
            WHERE k.title = u.title AND NOT list_contains(k.title, '')) AS by_title
    FROM marked u
    WHERE track_uri IS NULL OR starts_with(track_uri, 'music:local:')
)
SELECT origin, track_uri, track_name, artist_names, album_name, added_by, added_at,
    CASE WHEN len(by_place) = 1 THEN 'album_place' WHEN len(by_code) = 1 THEN 'isrc' WHEN len(by_title) = 1 THEN 'title'
         WHEN coalesce(by_place, by_code, by_title) IS NULL THEN 'none' ELSE 'ambiguous' END AS match_rule,
    CASE WHEN len(by_place) = 1 THEN by_place[1] WHEN len(by_code) = 1 THEN by_code[1]
         WHEN len(by_title) = 1 THEN by_title[1] END AS matched_uri
FROM compared
