-- The snapshots through 2018 whose films differ between the first load and a rebuild from all records.
WITH credits AS (
    SELECT * FROM (
        SELECT 'old' AS side, * FROM actor_films WHERE recorded_at < TIMESTAMP '2019-01-01'
        UNION ALL
        SELECT 'new', * FROM actor_films
    )
    WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY side, actorid, filmid ORDER BY record_id DESC) = 1
), spine AS (
    SELECT side, actorid, unnest(range(greatest(min(year), 1970), 2018 + 1))::INT AS current_year
    FROM credits GROUP BY side, actorid
), snapshots AS (
    SELECT s.side, s.actorid, current_year, count(filmid)::INT AS film_count,
        list((year, film, filmid, votes, rating) ORDER BY year, filmid) AS films,
        sum(rating::DECIMAL(18, 5)) AS total, count(rating) AS rated,
        CASE WHEN total > 8 * rated THEN 'star' WHEN total > 7 * rated THEN 'good'
            WHEN total > 6 * rated THEN 'average' ELSE 'bad' END AS class
    FROM spine s
    LEFT JOIN credits c ON c.side = s.side AND c.actorid = s.actorid AND c.year BETWEEN 1970 AND current_year
    GROUP BY s.side, s.actorid, current_year
)
SELECT actorid, current_year,
    CASE WHEN o.side IS NULL THEN 'added' WHEN n.side IS NULL THEN 'removed' ELSE 'revised' END AS outcome,
    o.film_count AS old_film_count, o.class AS old_class, n.film_count AS new_film_count, n.class AS new_class
FROM (SELECT * FROM snapshots WHERE side = 'old') o
FULL JOIN (SELECT * FROM snapshots WHERE side = 'new') n USING (actorid, current_year)
WHERE o.films IS DISTINCT FROM n.films
