WITH track_labels AS (
    SELECT track_uri, label FROM {{ feed_rows }} WHERE label != '' GROUP BY track_uri, label
    QUALIFY row_number() OVER (PARTITION BY track_uri ORDER BY count(*) DESC, label) = 1
), shares AS (
    SELECT genre, label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY genre) AS portion
    FROM {{ track_genres }} JOIN track_labels USING (track_uri)
    GROUP BY genre, label
)
SELECT genre, sum(n)::BIGINT AS track_count, count(*) AS label_count,
    first(label ORDER BY n DESC, label) AS top_label, max(portion) AS top_share,
    sum(portion * portion) AS concentration
FROM shares
GROUP BY genre
