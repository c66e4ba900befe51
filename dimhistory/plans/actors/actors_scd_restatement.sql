-- The versions through 2018 that only the first load, or only a rebuild from all records, has.
WITH credits AS (
    SELECT * FROM (
        SELECT 'withdrawn' AS side, * FROM actor_films WHERE recorded_at < TIMESTAMP '2019-01-01'
        UNION ALL
        SELECT 'added', * FROM actor_films
    )
    WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY side, actorid, filmid ORDER BY record_id DESC) = 1
), sums AS (
    SELECT side, actorid, y, sum(rating::DECIMAL(18, 5)) FILTER (year >= 1970) AS total,
        count(rating) FILTER (year >= 1970) AS rated, max(year) = y AS is_active
    FROM (SELECT *, unnest(range(greatest(year, 1970), 2018 + 1))::INT AS y FROM credits)
    GROUP BY side, actorid, y
), states AS (
    SELECT side, actorid, y, is_active,
        CASE WHEN total > 8 * rated THEN 'star' WHEN total > 7 * rated THEN 'good'
            WHEN total > 6 * rated THEN 'average' ELSE 'bad' END AS quality_class,
        y - row_number() OVER (PARTITION BY side, actorid, quality_class, is_active ORDER BY y) AS run
    FROM sums
)
SELECT actorid, min(y) AS start_year, side AS outcome, max(y) AS end_year, quality_class, is_active
FROM states GROUP BY side, actorid, quality_class, is_active, run
QUALIFY count(*) OVER (PARTITION BY actorid, start_year, end_year, quality_class, is_active) = 1
