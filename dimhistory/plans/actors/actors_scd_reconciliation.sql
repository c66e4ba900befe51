-- Actor years through 2018 whose holding version is absent or contradicts the actor's newest film array.
WITH films AS (
    SELECT DISTINCT actorid, current_year, e.*
    FROM (SELECT actorid, current_year, unnest(films) AS e FROM actor_snapshots)
    WHERE e.year BETWEEN 1970 AND 2018
), credits AS (
    SELECT * FROM films QUALIFY current_year = max(current_year) OVER (PARTITION BY actorid)
), spine AS (
    SELECT actorid, unnest(range(min(year), 2019))::INT AS y FROM credits GROUP BY actorid
), sums AS (
    SELECT s.actorid, y, sum(rating::DECIMAL(18, 5)) AS total, count(rating) AS rated, max(year) = y AS expected_active
    FROM spine s JOIN credits c ON c.actorid = s.actorid AND c.year <= y
    GROUP BY s.actorid, y
), compared AS (
    SELECT s.*, start_year, quality_class AS stored_class, is_active AS stored_active,
        CASE WHEN total > 8 * rated THEN 'star' WHEN total > 7 * rated THEN 'good'
            WHEN total > 6 * rated THEN 'average' ELSE 'bad' END AS expected_class
    FROM sums s LEFT JOIN actor_versions v ON v.actorid = s.actorid AND y BETWEEN start_year AND end_year
    QUALIFY row_number() OVER (PARTITION BY s.actorid, y ORDER BY start_year DESC) = 1
)
SELECT actorid, y AS year, if(start_year IS NULL, 'missing', 'differs') AS problem,
    expected_class, expected_active, stored_class, stored_active
FROM compared
WHERE stored_class IS DISTINCT FROM expected_class OR stored_active IS DISTINCT FROM expected_active
