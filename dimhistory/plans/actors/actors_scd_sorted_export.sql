-- The stored versions, numbered by name, start year and id.
SELECT row_number() OVER (ORDER BY actor NULLS LAST, start_year, actorid) AS row_no,
    actor, actorid, quality_class, is_active, start_year, end_year, current_year
FROM actor_versions
