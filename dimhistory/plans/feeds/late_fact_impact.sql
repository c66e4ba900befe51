-- Late additions and corrections of each actor that has any.
WITH records AS (
    SELECT actorid, greatest(year, 1970) AS loaded_in, year(recorded_at) - loaded_in AS delay,
        record_id > min(record_id) OVER (PARTITION BY actorid, filmid) AS corrects
    FROM (SELECT DISTINCT * FROM actor_films WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND year IS NOT NULL)
)
SELECT actorid, count(*) FILTER (NOT corrects) AS late_additions, count(*) FILTER (corrects) AS late_corrections,
    min(loaded_in) AS rebuild_from, max(delay)::INT AS max_delay
FROM records WHERE delay > 0 GROUP BY actorid
