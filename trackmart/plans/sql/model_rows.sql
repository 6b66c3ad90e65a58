-- Every row of every model as its key (the whole row if it has none), its exact values and its average.
SELECT 'combine_tracks' AS model, to_json(m) AS key, NULL::JSON AS exact, NULL::DOUBLE AS average
FROM {{ combine_tracks }} m
UNION ALL SELECT 'historic_popular', to_json(m), NULL, NULL FROM {{ historic_popular }} m
UNION ALL SELECT 'live_popular', to_json(m), NULL, NULL FROM {{ live_popular }} m
UNION ALL SELECT 'genre_combined', to_json(m), NULL, NULL FROM {{ genre_combined }} m
UNION ALL SELECT 'genre_artist', to_json(m), NULL, NULL FROM {{ genre_artist }} m
UNION ALL SELECT 'label_activity', json_array(label), json_array(total_tracks), avg_popularity FROM {{ label_activity }}
UNION ALL SELECT 'track_age', json_array(release_year), json_array(total_tracks), avg_popularity FROM {{ track_age }}
UNION ALL SELECT 'genre_summary', json_array(genre), json_array(total_tracks), avg_popularity FROM {{ genre_summary }}
UNION ALL SELECT 'genre_by_year', json_array(release_year, genre), json_array(total_tracks), avg_popularity
FROM {{ genre_by_year }}
UNION ALL SELECT 'genre_artist_popularity', json_array(genre, artist_name, track_name), json_array(track_popularity),
    genre_popularity
FROM {{ genre_artist_popularity }}
UNION ALL SELECT 'artist_collab', json_array(artist_a, artist_b), json_array(collaboration_count, track_names), NULL
FROM {{ artist_collab }}
UNION ALL SELECT 'artist_label_relationship',
    json_array(artist_name, label, track_name, track_uri, release_date, collaboration_count), json_array(track_count), NULL
FROM {{ artist_label_relationship }}
UNION ALL SELECT 'top_artists_by_popularity', json_array(artist_name), json_array(track_count), avg_popularity
FROM {{ top_artists_by_popularity }}
UNION ALL SELECT 'top_artists_by_track_count', json_array(artist_name), json_array(track_count), NULL
FROM {{ top_artists_by_track_count }}
