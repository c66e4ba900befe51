-- The snapshot of the year after the last stored one.
WITH credits AS (
    SELECT * FROM actor_films
    WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY actorid, filmid ORDER BY record_id DESC) = 1
), due AS (
    SELECT coalesce((SELECT max(current_year) + 1 FROM actor_snapshots), (SELECT min(year) FROM credits)) AS year
), stored AS (
    SELECT * FROM actor_snapshots WHERE current_year = (SELECT year - 1 FROM due)
), parts AS (
    SELECT actorid, actor, 0 AS part, 0 AS place, NULL AS filmid, NULL AS rating FROM stored
    UNION ALL
    SELECT actorid, NULL, 1, place, e.filmid, e.rating
    FROM (SELECT actorid, generate_subscripts(films, 1) AS place, unnest(films) AS e FROM stored) WHERE e IS NOT NULL
    UNION ALL
    SELECT actorid, actor, 2, 0, filmid, rating FROM credits WHERE year = (SELECT year FROM due)
), sums AS (
    SELECT max_by(actor, (part, actor)) AS actor, actorid, (count(*) FILTER (part > 0))::INT AS film_count,
        last(filmid ORDER BY part, place, filmid) AS last_filmid,
        sum(rating::DECIMAL(18, 5)) AS total, count(rating) AS rated, max(part) = 2 AS is_active
    FROM parts GROUP BY actorid
)
SELECT actor, actorid, (SELECT year FROM due) AS current_year, film_count, last_filmid,
    (total / rated)::FLOAT AS avg_rating,
    CASE WHEN total > 8 * rated THEN 'star' WHEN total > 7 * rated THEN 'good'
        WHEN total > 6 * rated THEN 'average' ELSE 'bad' END AS quality_class,
    is_active
FROM sums
