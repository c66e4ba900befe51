-- The versions of each start year, by the tracked values that differ from the actor's previous version.
WITH compared AS (
    SELECT v.start_year, if(p.actorid IS NULL, NULL,
        (v.quality_class IS DISTINCT FROM p.quality_class)::INT + 2 * (v.is_active IS DISTINCT FROM p.is_active)::INT
    ) AS changed
    FROM actor_versions v ASOF LEFT JOIN actor_versions p ON p.actorid = v.actorid AND v.start_year > p.start_year
)
SELECT start_year, count(*) FILTER (changed IS NULL) AS new_actor, count(*) FILTER (changed = 1) AS class_only,
    count(*) FILTER (changed = 2) AS activity_only, count(*) FILTER (changed = 3) AS class_and_activity,
    count(*) FILTER (changed = 0) AS nothing_tracked
FROM compared GROUP BY start_year
