-- Every actor's snapshot of every year from 1970 through 2022, from all their credits up to it.
WITH credits AS (
    SELECT * FROM actor_films
    WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY actorid, filmid ORDER BY record_id DESC) = 1
), spine AS (
    SELECT actorid, unnest(range(greatest(min(year), 1970), 2022 + 1))::INT AS y FROM credits GROUP BY actorid
), sums AS (
    SELECT s.actorid, y, count(filmid)::INT AS film_count,
        first(filmid ORDER BY year, filmid) AS first_filmid, last(filmid ORDER BY year, filmid) AS last_filmid,
        sum(rating::DECIMAL(18, 5)) AS total, count(rating) AS rated, count(*) FILTER (year = y) > 0 AS is_active
    FROM spine s LEFT JOIN credits c ON c.actorid = s.actorid AND c.year BETWEEN 1970 AND y
    GROUP BY s.actorid, y
)
SELECT
    coalesce(
        (SELECT max_by(actor, (year, actor)) FROM credits n WHERE n.actorid = s.actorid AND n.year <= y),
        (SELECT max_by(actor, (-year, actor)) FROM credits n WHERE n.actorid = s.actorid)
    ) AS actor,
    actorid, y AS current_year, film_count, first_filmid, last_filmid, (total / rated)::FLOAT AS avg_rating,
    CASE WHEN total > 8 * rated THEN 'star' WHEN total > 7 * rated THEN 'good'
        WHEN total > 6 * rated THEN 'average' ELSE 'bad' END AS quality_class,
    is_active
FROM sums s
