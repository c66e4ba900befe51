-- The record with the greatest id of every credit.
WITH credits AS (
    SELECT * FROM actor_films
    WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY actorid, filmid ORDER BY record_id DESC) = 1
)
SELECT actorid, filmid, record_id, actor, film, year, votes, rating FROM credits
