-- Each actor's number of credits in every year since their debut.
WITH credits AS (
    SELECT * FROM actor_films
    WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY actorid, filmid ORDER BY record_id DESC) = 1
), spine AS (
    SELECT actorid, min(year) AS first_year, unnest(range(greatest(min(year), 1970), 2022 + 1))::INT AS year
    FROM credits GROUP BY actorid
)
SELECT actorid, year, first_year, count(filmid) AS film_count
FROM spine LEFT JOIN credits USING (actorid, year) GROUP BY actorid, year, first_year
