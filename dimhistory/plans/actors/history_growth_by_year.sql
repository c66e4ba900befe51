-- The size of each yearly actor snapshot, from the length of every history in it.
WITH credits AS (
    SELECT * FROM actor_films
    WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY actorid, filmid ORDER BY record_id DESC) = 1
), lengths AS (
    SELECT actorid, y, count(*) FILTER (year >= 1970) AS length
    FROM (SELECT *, unnest(range(greatest(year, 1970), 2022 + 1)) AS y FROM credits) GROUP BY actorid, y
)
SELECT y::INT AS year, count(actorid) AS snapshot_rows, coalesce(sum(length), 0)::BIGINT AS history_elements,
    coalesce(max(length), 0) AS longest_history, (sum(history_elements) OVER (ORDER BY y))::BIGINT AS stored_elements
FROM range(1970, 2022 + 1) years(y) LEFT JOIN lengths USING (y) GROUP BY y
