-- Runs of consecutive years with equal class and activity among the actor snapshots.
SELECT first(actor ORDER BY y) AS actor, actorid, quality_class, is_active,
    min(y) AS start_year, max(y) AS end_year, max(y) AS current_year
FROM (
    SELECT *, current_year AS y,
        y - row_number() OVER (PARTITION BY actorid, quality_class, is_active ORDER BY current_year) AS run
    FROM actor_snapshots
)
GROUP BY actorid, quality_class, is_active, run
