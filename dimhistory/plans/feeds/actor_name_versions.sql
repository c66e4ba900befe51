-- Runs of equal name among each actor's records.
WITH records AS (
    SELECT *, row_number() OVER (PARTITION BY actorid ORDER BY record_id)
        - row_number() OVER (PARTITION BY actorid, actor ORDER BY record_id) AS run
    FROM (SELECT DISTINCT * FROM actor_films WHERE actorid IS NOT NULL AND actor IS NOT NULL)
)
SELECT actorid, row_number() OVER (PARTITION BY actorid ORDER BY min(record_id)) AS version_no,
    actor,
    min(record_id) AS first_record_id, max(record_id) AS last_record_id, count(*) AS record_count
FROM records GROUP BY actorid, actor, run
