-- Each record with its actor's totals through the record's year.
SELECT record_id, actorid, year, count(*) OVER frame AS records_so_far, (sum(votes) OVER frame)::BIGINT AS votes_so_far,
    avg(rating::DECIMAL(18, 5)) OVER frame AS mean_rating
FROM (SELECT DISTINCT * FROM actor_films WHERE actorid IS NOT NULL AND year IS NOT NULL)
WINDOW frame AS (PARTITION BY actorid ORDER BY year RANGE UNBOUNDED PRECEDING)
