-- The active share of each debut year's actors, year by year.
WITH credits AS (
    SELECT * FROM actor_films
    WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY actorid, filmid ORDER BY record_id DESC) = 1
), spine AS (
    SELECT actorid, min(year) AS first_year, unnest(range(greatest(min(year), 1970), 2022 + 1))::INT AS year
    FROM credits GROUP BY actorid
)
SELECT first_year, year, count(DISTINCT actorid) AS cohort_size,
    count(DISTINCT actorid) FILTER (filmid IS NOT NULL) AS active_actors, active_actors / cohort_size AS active_share
FROM spine LEFT JOIN credits USING (actorid, year) GROUP BY first_year, year
