-- The type-2 actor history, rebuilt in full through 2022.
WITH credits AS (
    SELECT * FROM actor_films
    WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY actorid, filmid ORDER BY record_id DESC) = 1
), spine AS (
    SELECT actorid, unnest(range(greatest(min(year), 1970), 2022 + 1))::INT AS y FROM credits GROUP BY actorid
), sums AS (
    SELECT s.actorid, y, sum(rating::DECIMAL(18, 5)) AS total, count(rating) AS rated,
        count(*) FILTER (year = y) > 0 AS is_active
    FROM spine s LEFT JOIN credits c ON c.actorid = s.actorid AND c.year BETWEEN 1970 AND y
    GROUP BY s.actorid, y
), states AS (
    SELECT actorid, y, is_active,
        CASE WHEN total > 8 * rated THEN 'star' WHEN total > 7 * rated THEN 'good'
            WHEN total > 6 * rated THEN 'average' ELSE 'bad' END AS quality_class
    FROM sums
), runs AS (
    SELECT actorid, quality_class, is_active, min(y) AS start_year, max(y) AS end_year
    FROM (
        SELECT *, y - row_number() OVER (PARTITION BY actorid, quality_class, is_active ORDER BY y) AS run FROM states
    )
    GROUP BY actorid, quality_class, is_active, run
)
SELECT
    coalesce(
        (SELECT max_by(actor, (year, actor)) FROM credits n WHERE n.actorid = r.actorid AND n.year <= start_year),
        (SELECT max_by(actor, (-year, actor)) FROM credits n WHERE n.actorid = r.actorid)
    ) AS actor,
    *, greatest(end_year, 2018) AS current_year
FROM runs r
