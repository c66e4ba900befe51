-- Each year's classes, worked out both from the records made by its end and from all, where they differ.
WITH credits AS (
    SELECT *
    FROM (SELECT *, unnest(range(1970, 2022 + 1))::INT AS y FROM actor_films), unnest([true, false]) views(today)
    WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND year IS NOT NULL AND (today OR year(recorded_at) <= y)
    QUALIFY row_number() OVER (PARTITION BY today, y, actorid, filmid ORDER BY record_id DESC) = 1
), sums AS (
    SELECT today, actorid, y, sum(rating::DECIMAL(18, 5)) FILTER (year >= 1970) AS total,
        count(rating) FILTER (year >= 1970) AS rated
    FROM credits WHERE year <= y GROUP BY today, actorid, y
), classes AS (
    SELECT today, actorid, y,
        CASE WHEN total > 8 * rated THEN 'star' WHEN total > 7 * rated THEN 'good'
            WHEN total > 6 * rated THEN 'average' ELSE 'bad' END AS quality_class
    FROM sums
)
SELECT actorid, y AS year,
    max(quality_class) FILTER (NOT today) AS class_then, max(quality_class) FILTER (today) AS class_now
FROM classes GROUP BY actorid, y HAVING class_then IS DISTINCT FROM class_now
