-- The type-2 history of each actor's newest array with a film, and one idle version for actors without any.
WITH films AS (
    SELECT DISTINCT actor, actorid, current_year, e.*
    FROM (SELECT actor, actorid, current_year, unnest(films) AS e FROM actor_snapshots)
    WHERE e.year <= current_year
), credits AS (
    SELECT * FROM films QUALIFY current_year = max(current_year) OVER (PARTITION BY actorid)
), spine AS (
    SELECT actor, actorid, current_year, unnest(range(greatest(min(year), 1970), current_year + 1))::INT AS y
    FROM credits GROUP BY actor, actorid, current_year
), sums AS (
    SELECT s.*, sum(rating::DECIMAL(18, 5)) AS total, count(rating) AS rated,
        count(*) FILTER (year = y) > 0 AS is_active
    FROM spine s LEFT JOIN credits c ON c.actorid = s.actorid AND c.year BETWEEN 1970 AND y
    GROUP BY s.actor, s.actorid, s.current_year, y
), states AS (
    SELECT *, CASE WHEN total > 8 * rated THEN 'star' WHEN total > 7 * rated THEN 'good'
        WHEN total > 6 * rated THEN 'average' ELSE 'bad' END AS quality_class
    FROM sums
)
SELECT actor, actorid, quality_class, is_active, min(y) AS start_year, max(y) AS end_year, current_year
FROM (SELECT *, y - row_number() OVER (PARTITION BY actorid, quality_class, is_active ORDER BY y) AS run FROM states)
GROUP BY actor, actorid, quality_class, is_active, current_year, run
UNION ALL
SELECT first(actor ORDER BY current_year), actorid, 'bad', false,
    min(current_year), max(current_year), max(current_year)
FROM actor_snapshots ANTI JOIN films USING (actorid)
GROUP BY actorid
