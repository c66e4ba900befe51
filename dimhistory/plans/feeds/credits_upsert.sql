-- The credits of the first load, merged with those recorded since.
WITH sides AS (
    SELECT *, recorded_at < TIMESTAMP '2019-01-01' AS early FROM actor_films
    WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY actorid, filmid, early ORDER BY record_id DESC) = 1
)
SELECT actorid, filmid,
    last(actor ORDER BY early) AS actor, last(film ORDER BY early) AS film, last(year ORDER BY early) AS year,
    first(votes ORDER BY early) AS votes, first(rating ORDER BY early) AS rating,
    CASE WHEN count(*) = 2 THEN 'updated' WHEN bool_and(early) THEN 'kept' ELSE 'inserted' END AS outcome
FROM sides GROUP BY actorid, filmid
