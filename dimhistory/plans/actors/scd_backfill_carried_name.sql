-- Runs of equal class and activity among the stored actor snapshots, under their first name.
SELECT first(actor ORDER BY y) AS actor, actorid, quality_class, is_active, min(y) AS start_year, max(y) AS end_year,
    (SELECT max(current_year) FROM actor_snapshots) AS current_year
FROM (
    SELECT *, current_year AS y, row_number() OVER (PARTITION BY actorid ORDER BY current_year)
        - row_number() OVER (PARTITION BY actorid, quality_class, is_active ORDER BY current_year) AS run
    FROM actor_snapshots
)
GROUP BY actorid, quality_class, is_active, run
