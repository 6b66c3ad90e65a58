WITH sides AS (
    SELECT feed, track_uri, count(*) AS n, max(popularity) AS best,
        list_distinct(list(track_name)) AS titles, list_distinct(list(label)) AS imprints
    FROM {{ feed_rows }}
    WHERE track_uri IS NOT NULL
    GROUP BY feed, track_uri
)
SELECT track_uri,
    CASE WHEN h.n IS NULL THEN 'live_only' WHEN l.n IS NULL THEN 'historic_only' ELSE 'both' END AS presence,
    coalesce(l.n, 0) AS live_rows, coalesce(h.n, 0) AS historic_rows,
    l.best AS live_popularity, h.best AS historic_popularity, l.best::BIGINT - h.best AS popularity_change,
    CASE WHEN len(l.titles) * len(h.titles) > 0 THEN list_has_any(l.titles, h.titles) END AS title_agrees,
    CASE WHEN len(l.imprints) * len(h.imprints) > 0
         THEN list_has_any(l.imprints, h.imprints) END AS label_agrees
FROM (SELECT * FROM sides WHERE feed = 'live') l
FULL JOIN (SELECT * FROM sides WHERE feed = 'historic') h USING (track_uri)
