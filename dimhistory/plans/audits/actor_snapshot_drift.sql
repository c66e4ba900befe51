-- The stored actor snapshots whose derived columns differ from those of their unnested films.
WITH sums AS (
    SELECT actorid, current_year, avg_rating, quality_class AS stored_class, is_active,
        sum(e.rating::DECIMAL(18, 5)) AS total, count(e.rating) AS rated,
        count(*) FILTER (e.year = current_year) > 0 AS has_film
    FROM actor_snapshots
    LEFT JOIN (SELECT actorid, current_year, unnest(films) AS e FROM actor_snapshots) USING (actorid, current_year)
    GROUP BY actorid, current_year, avg_rating, quality_class, is_active
), derived AS (
    SELECT *,
        CASE WHEN total > 8 * rated THEN 'star' WHEN total > 7 * rated THEN 'good'
            WHEN total > 6 * rated THEN 'average' ELSE 'bad' END AS quality_class
    FROM sums
)
SELECT actorid, current_year, 'wrong_mean' AS problem FROM derived
WHERE abs(avg_rating - total / rated) > 1e-4 OR (avg_rating IS NULL) <> (rated = 0)
UNION ALL
SELECT actorid, current_year, 'wrong_class' FROM derived WHERE stored_class IS DISTINCT FROM quality_class
UNION ALL
SELECT actorid, current_year, 'wrong_activity' FROM derived WHERE coalesce(is_active, false) <> has_film
