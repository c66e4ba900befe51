-- The state of each actor in every covered year.
WITH held AS (
    SELECT * FROM (SELECT *, unnest(range(start_year, end_year + 1))::INT AS year FROM actor_versions)
    QUALIFY row_number() OVER (PARTITION BY actorid, year ORDER BY start_year DESC) = 1
)
SELECT actorid, year, quality_class, is_active FROM held
