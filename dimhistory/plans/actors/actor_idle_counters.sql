-- Each actor's distance from their last active year, in every year since their debut.
WITH credits AS (
    SELECT * FROM actor_films
    WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY actorid, filmid ORDER BY record_id DESC) = 1
), spine AS (
    SELECT actorid, list(DISTINCT year) AS active,
        unnest(range(min(year), (SELECT max(year) FROM credits) + 1))::INT AS year
    FROM credits GROUP BY actorid
)
SELECT actorid, year, year - list_max([y FOR y IN active IF y <= year]) AS years_idle, year IN active AS is_active,
    year = list_min(active) OR year - 1 IN active AS lagged_active
FROM spine
