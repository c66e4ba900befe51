-- Each actor's totals over all their credits.
WITH credits AS (
    SELECT * FROM actor_films
    WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY actorid, filmid ORDER BY record_id DESC) = 1
), sums AS (
    SELECT actorid, count(*) AS film_count, max(year) AS last_year,
        sum(rating::DECIMAL(18, 5)) AS total, count(rating) AS rated
    FROM credits GROUP BY actorid
)
SELECT actorid, film_count, last_year, (total / rated)::FLOAT AS avg_rating,
    CASE WHEN total > 8 * rated THEN 'star' WHEN total > 7 * rated THEN 'good'
        WHEN total > 6 * rated THEN 'average' ELSE 'bad' END AS quality_class
FROM sums
