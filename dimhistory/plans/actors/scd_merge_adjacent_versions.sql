-- The stored versions with overlaps cut, regrouped from the single years that are left.
WITH years AS (
    SELECT v.*, unnest(range(v.start_year, least(v.end_year + 1, n.start_year)))::INT AS y
    FROM actor_versions v
    ASOF LEFT JOIN (SELECT * FROM actor_versions WHERE end_year >= start_year) n
        ON n.actorid = v.actorid AND v.start_year < n.start_year
    WHERE v.end_year >= v.start_year
)
SELECT first(actor ORDER BY y) AS actor, actorid, quality_class, is_active, min(y) AS start_year, max(y) AS end_year,
    count(DISTINCT start_year) AS pieces
FROM (SELECT *, y - row_number() OVER (PARTITION BY actorid, quality_class, is_active ORDER BY y) AS run FROM years)
GROUP BY actorid, quality_class, is_active, run
