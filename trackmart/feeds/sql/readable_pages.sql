-- The readable pages, with their items as a list of JSON values.
WITH documents AS (
    SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS document FROM playlist_pages
)
SELECT * EXCLUDE (document), json_extract(document, '$.items[*]') AS items
FROM documents
WHERE json_type(document, '$.items') = 'ARRAY'
