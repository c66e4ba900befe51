-- The rows of listed and of other actors in every period of the four tables.
WITH stored AS (
    SELECT 'actor_films' AS table_name, year AS period, actorid FROM actor_films
    UNION ALL SELECT 'actor_snapshots', current_year, actorid FROM actor_snapshots
    UNION ALL SELECT 'actor_versions', start_year, actorid FROM actor_versions
    UNION ALL SELECT 'actor_agency_versions', start_year, actorid FROM actor_agency_versions
), marked AS (
    SELECT *, coalesce(actorid IN (SELECT actorid FROM erasure_requests), false) AS listed FROM stored
)
SELECT table_name, period, count(*) FILTER (listed) AS rows_erased, count(*) FILTER (NOT listed) AS rows_left,
    count(DISTINCT actorid) FILTER (NOT listed) AS actors_left, bool_or(listed) AS rewritten
FROM marked
GROUP BY table_name, period
