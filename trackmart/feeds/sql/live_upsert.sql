WITH source AS (SELECT * FROM {{ live_load }})
SELECT s.*, CASE WHEN EXISTS (SELECT 1 FROM live_tracks t WHERE s.track_uri IS NOT DISTINCT FROM t.track_uri
    AND s.added_by IS NOT DISTINCT FROM t.added_by AND s.added_at IS NOT DISTINCT FROM t.added_at)
    THEN 'replaced' ELSE 'inserted' END AS merge_action
FROM source s
UNION ALL BY NAME
SELECT t.*, 'kept' AS merge_action
FROM live_tracks t ANTI JOIN source s ON s.track_uri IS NOT DISTINCT FROM t.track_uri
    AND s.added_by IS NOT DISTINCT FROM t.added_by AND s.added_at IS NOT DISTINCT FROM t.added_at
