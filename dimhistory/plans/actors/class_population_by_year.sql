-- The actors of every covered year, counted by class and activity.
WITH held AS (
    SELECT * FROM (SELECT *, unnest(range(start_year, end_year + 1))::INT AS year FROM actor_versions)
    QUALIFY row_number() OVER (PARTITION BY actorid, year ORDER BY start_year DESC) = 1
)
SELECT year,
    count(*) FILTER (quality_class = 'star') AS star_actors,
    count(*) FILTER (quality_class = 'good') AS good_actors,
    count(*) FILTER (quality_class = 'average') AS average_actors,
    count(*) FILTER (quality_class = 'bad') AS bad_actors,
    count(*) - star_actors - good_actors - average_actors - bad_actors AS other_actors,
    count(*) FILTER (is_active) AS active_actors
FROM held GROUP BY year
