-- Runs over each actor's yearly source: the latest sound version through 2018, then the snapshots.
WITH sound AS (
    SELECT *, least(end_year, lead(start_year) OVER (PARTITION BY actorid ORDER BY start_year) - 1, 2018) AS last_year
    FROM actor_versions WHERE end_year >= start_year
), years AS (
    SELECT actor, actorid, quality_class, is_active, unnest(range(start_year, last_year + 1))::INT AS y FROM sound
    UNION ALL
    SELECT actor, actorid, quality_class, is_active, current_year
    FROM actor_snapshots WHERE current_year BETWEEN 2019 AND 2022
), runs AS (
    SELECT first(actor ORDER BY y) AS actor, actorid, quality_class, is_active,
        min(y) AS start_year, max(y) AS end_year, greatest(max(y), 2018) AS current_year
    FROM (SELECT *, y - row_number() OVER (PARTITION BY actorid, quality_class, is_active ORDER BY y) AS run FROM years)
    GROUP BY actorid, quality_class, is_active, run
)
SELECT row_number() OVER (ORDER BY actor NULLS LAST, start_year, actorid) AS row_no, * FROM runs
