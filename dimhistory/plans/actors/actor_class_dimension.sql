-- The repaired versions with a surrogate key and their previous and latest class.
WITH years AS (
    SELECT v.*, unnest(range(v.start_year, least(v.end_year + 1, n.start_year)))::INT AS y
    FROM actor_versions v
    ASOF LEFT JOIN (SELECT * FROM actor_versions WHERE end_year >= start_year) n
        ON n.actorid = v.actorid AND v.start_year < n.start_year
    WHERE v.end_year >= v.start_year
), repaired AS (
    SELECT actorid, first(actor ORDER BY y) AS actor, quality_class, is_active,
        min(y) AS start_year, max(y) AS end_year,
        count(*) FILTER (y = (SELECT max(current_year) FROM actor_versions)) > 0 AS is_current
    FROM (SELECT *, y - row_number() OVER (PARTITION BY actorid, quality_class, is_active ORDER BY y) AS run FROM years)
    GROUP BY actorid, quality_class, is_active, run
)
SELECT md5(start_year || ':' || actorid) AS version_key, actorid, (row_number() OVER ordered)::INT AS version_no,
    actor, quality_class, is_active, start_year, end_year, lag(quality_class) OVER ordered AS previous_class,
    first_value(quality_class) OVER (PARTITION BY actorid ORDER BY start_year DESC) AS latest_class, is_current
FROM repaired WINDOW ordered AS (PARTITION BY actorid ORDER BY start_year)
