-- What the snapshots of 2019 mean for each stored version.
WITH open_versions AS (
    SELECT * FROM actor_versions WHERE end_year = 2018 AND current_year = 2018
    QUALIFY start_year = max(start_year) OVER (PARTITION BY actorid)
), incoming AS (
    SELECT * FROM actor_snapshots WHERE current_year = 2019
)
SELECT o.actorid, o.start_year,
    CASE WHEN i.actorid IS NULL THEN 'missing'
        WHEN i.quality_class IS DISTINCT FROM o.quality_class OR i.is_active IS DISTINCT FROM o.is_active THEN 'changed'
        ELSE 'unchanged' END AS delta_class,
    o.quality_class AS old_class, o.is_active AS old_active, i.quality_class AS new_class, i.is_active AS new_active
FROM open_versions o LEFT JOIN incoming i ON i.actorid = o.actorid
UNION ALL
SELECT actorid, start_year, 'historical', quality_class, is_active, NULL, NULL
FROM actor_versions ANTI JOIN open_versions USING (actorid, start_year)
UNION ALL
SELECT actorid, 2019, 'new', NULL, NULL, quality_class, is_active FROM incoming ANTI JOIN open_versions USING (actorid)
