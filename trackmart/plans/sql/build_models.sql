SELECT 'combine_tracks' AS model, count(*) AS row_count FROM {{ combine_tracks }}
UNION ALL SELECT 'historic_popular', count(*) FROM {{ historic_popular }}
UNION ALL SELECT 'live_popular', count(*) FROM {{ live_popular }}
UNION ALL SELECT 'label_activity', count(*) FROM {{ label_activity }}
UNION ALL SELECT 'track_age', count(*) FROM {{ track_age }}
UNION ALL SELECT 'genre_combined', count(*) FROM {{ genre_combined }}
UNION ALL SELECT 'genre_summary', count(*) FROM {{ genre_summary }}
UNION ALL SELECT 'genre_by_year', count(*) FROM {{ genre_by_year }}
UNION ALL SELECT 'genre_artist', count(*) FROM {{ genre_artist }}
UNION ALL SELECT 'genre_artist_popularity', count(*) FROM {{ genre_artist_popularity }}
UNION ALL SELECT 'artist_collab', count(*) FROM {{ artist_collab }}
UNION ALL SELECT 'artist_label_relationship', count(*) FROM {{ artist_label_relationship }}
UNION ALL SELECT 'top_artists_by_popularity', count(*) FROM {{ top_artists_by_popularity }}
UNION ALL SELECT 'top_artists_by_track_count', count(*) FROM {{ top_artists_by_track_count }}
