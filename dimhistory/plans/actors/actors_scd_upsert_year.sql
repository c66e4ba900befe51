-- The stored versions after an upsert of the snapshots of 2019.
WITH delta_2019 AS (
    SELECT s.actor, s.actorid, s.quality_class, s.is_active, coalesce(o.start_year, 2019) AS start_year
    FROM actor_snapshots s
    LEFT JOIN (
        SELECT * FROM actor_versions WHERE end_year = 2018 AND current_year = 2018
        QUALIFY start_year = max(start_year) OVER (PARTITION BY actorid)
    ) o ON o.actorid = s.actorid
        AND o.quality_class IS NOT DISTINCT FROM s.quality_class AND o.is_active IS NOT DISTINCT FROM s.is_active
    WHERE s.current_year = 2019
), after_2019 AS (
    SELECT * FROM actor_versions ANTI JOIN delta_2019 USING (actorid, start_year)
    UNION ALL
    SELECT actor, actorid, quality_class, is_active, start_year, 2019, 2019
    FROM actor_versions SEMI JOIN delta_2019 USING (actorid, start_year)
    UNION ALL
    SELECT *, 2019, 2019 FROM delta_2019 ANTI JOIN actor_versions USING (actorid, start_year)
)
SELECT * FROM after_2019
