-- Each faulty version, judged against the same actor's earlier sound versions.
WITH judged AS (
    SELECT v.actorid, v.start_year, v.end_year, CASE
        WHEN v.end_year IS NULL OR v.end_year < v.start_year THEN 'bad_interval'
        WHEN v.start_year <= max(e.end_year) THEN 'overlap'
        WHEN v.start_year > max(e.end_year) + 1 THEN 'gap'
        WHEN arg_max(
            e.quality_class IS NOT DISTINCT FROM v.quality_class AND e.is_active IS NOT DISTINCT FROM v.is_active,
            e.start_year
        ) THEN 'unmerged' END AS problem
    FROM actor_versions v
    LEFT JOIN actor_versions e ON e.actorid = v.actorid AND e.start_year < v.start_year AND e.end_year >= e.start_year
    GROUP BY v.actorid, v.start_year, v.end_year
)
SELECT * FROM judged WHERE problem IS NOT NULL
