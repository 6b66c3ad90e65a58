WITH published AS (
    SELECT *, row_number() OVER (PARTITION BY model, key) AS copy FROM {{ model_rows }}
), candidate AS (
    WITH live_tracks AS MATERIALIZED {{ live_load }}
    SELECT *, row_number() OVER (PARTITION BY model, key) AS copy FROM {{ model_rows }}
), matched AS (
    SELECT model, p.copy AS old, c.copy AS new,
        p.exact != c.exact OR (p.average IS NULL) != (c.average IS NULL) OR abs(p.average - c.average) > 1e-9 AS differs
    FROM published p FULL JOIN candidate c USING (model, key, copy)
)
SELECT model, count(old) AS published_rows, count(new) AS candidate_rows,
    count(new) FILTER (WHERE old IS NULL) AS added_rows, count(old) FILTER (WHERE new IS NULL) AS removed_rows,
    count(*) FILTER (WHERE old = new AND differs) AS changed_rows
FROM {{ build_models }} LEFT JOIN matched USING (model)
GROUP BY model
