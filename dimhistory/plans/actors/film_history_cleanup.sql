-- What is dropped from each stored film array, and the film ids that are left.
WITH elements AS (
    SELECT actorid, current_year, e, count(*) AS copies
    FROM (SELECT actorid, current_year, unnest(films) AS e FROM actor_snapshots)
    GROUP BY actorid, current_year, e
)
SELECT actorid, current_year,
    coalesce(sum(copies) FILTER (e IS NULL), 0)::INT AS null_elements,
    coalesce(sum(copies - 1) FILTER (e IS NOT NULL), 0)::INT AS repeated_elements,
    count(e)::INT AS film_count,
    coalesce(string_agg(e.filmid, ',' ORDER BY e.year NULLS LAST, e.filmid), '') AS filmids
FROM actor_snapshots LEFT JOIN elements USING (actorid, current_year)
GROUP BY actorid, current_year
