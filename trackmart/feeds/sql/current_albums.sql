-- Each album's latest lookup.
SELECT * FROM album_details
QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY fetched_at DESC, lookup_id DESC) = 1
