-- Each actor's credits from 1970 through 2022, numbered by year and film id.
WITH credits AS (
    SELECT * FROM actor_films
    WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY actorid, filmid ORDER BY record_id DESC) = 1
)
SELECT actorid, (row_number() OVER (PARTITION BY actorid ORDER BY year, filmid))::INT AS ordinal,
    year, film, filmid, votes, rating
FROM credits WHERE year BETWEEN 1970 AND 2022
