-- The stored versions as they stood after the load of 2010.
SELECT actor, actorid, quality_class, is_active, start_year, if(end_year > 2010, 2010, end_year) AS end_year,
    if(current_year > 2010, 2010, current_year) AS current_year
FROM actor_versions WHERE start_year <= 2010
