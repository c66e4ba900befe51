-- Runs over the years that a version of each of the two tables holds.
WITH classes AS (
    SELECT * FROM (SELECT *, unnest(range(start_year, end_year + 1))::INT AS y FROM actor_versions)
    QUALIFY start_year = max(start_year) OVER (PARTITION BY actorid, y)
), agencies AS (
    SELECT * FROM (SELECT *, unnest(range(start_year, end_year + 1))::INT AS y FROM actor_agency_versions)
    QUALIFY start_year = max(start_year) OVER (PARTITION BY actorid, y)
), years AS (
    SELECT actorid, y, quality_class, is_active, agency, is_exclusive,
        y - row_number() OVER (PARTITION BY actorid, quality_class, is_active, agency, is_exclusive ORDER BY y) AS run
    FROM classes JOIN agencies USING (actorid, y)
)
SELECT actorid, min(y) AS start_year, max(y) AS end_year, quality_class, is_active, agency, is_exclusive
FROM years
GROUP BY actorid, quality_class, is_active, agency, is_exclusive, run
