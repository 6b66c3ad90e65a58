SELECT DISTINCT track_name, genre AS final_genre FROM {{ genre_mentions }} WHERE genre != ''
