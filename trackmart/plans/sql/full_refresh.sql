WITH historic_tracks AS MATERIALIZED {{ historic_load }}, live_tracks AS MATERIALIZED {{ live_load }}
SELECT model AS table_name, row_count FROM {{ build_models }}
UNION ALL SELECT 'historic_tracks', count(*) FROM historic_tracks
UNION ALL SELECT 'live_tracks', count(*) FROM live_tracks
