-- The version that holds each actor's year 2010.
WITH held AS (
    SELECT * FROM (SELECT *, unnest(range(start_year, end_year + 1))::INT AS year FROM actor_versions)
    QUALIFY row_number() OVER (PARTITION BY actorid, year ORDER BY start_year DESC) = 1
)
SELECT actorid, actor, quality_class, is_active, start_year, end_year FROM held WHERE year = 2010
