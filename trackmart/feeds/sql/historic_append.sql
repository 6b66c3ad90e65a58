SELECT s.*
FROM {{ historic_load }} s ANTI JOIN historic_tracks t ON s.track_uri IS NOT DISTINCT FROM t.track_uri
    AND s.added_by IS NOT DISTINCT FROM t.added_by AND s.added_at IS NOT DISTINCT FROM t.added_at
