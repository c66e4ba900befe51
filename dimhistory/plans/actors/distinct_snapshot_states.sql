-- The actor snapshots, grouped by everything but the year.
SELECT actorid, min(current_year) AS first_year, max(current_year) AS last_year, count(*) AS snapshots,
    len(films)::INT AS film_count
FROM actor_snapshots GROUP BY actor, actorid, films, avg_rating, quality_class, is_active
