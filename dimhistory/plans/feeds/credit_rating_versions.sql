-- Runs of equal rating among each credit's records.
WITH records AS (
    SELECT *, row_number() OVER (PARTITION BY actorid, filmid ORDER BY record_id)
        - row_number() OVER (PARTITION BY actorid, filmid, rating ORDER BY record_id) AS run
    FROM (SELECT DISTINCT * FROM actor_films WHERE actorid IS NOT NULL AND filmid IS NOT NULL)
)
SELECT actorid, filmid, row_number() OVER (PARTITION BY actorid, filmid ORDER BY min(record_id)) AS version_no,
    rating, first(votes ORDER BY record_id) AS votes,
    min(record_id) AS first_record_id, max(record_id) AS last_record_id, count(*) AS record_count
FROM records GROUP BY actorid, filmid, rating, run
