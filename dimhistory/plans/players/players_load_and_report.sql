-- Per player: the state in 2022, all history elements, the runs through 2021, and the growth as of 2001.
WITH facts AS (
    SELECT * FROM player_seasons WHERE player_name IS NOT NULL AND season <= 2022
    QUALIFY row_number() OVER (PARTITION BY player_name, season ORDER BY record_id DESC) = 1
), spine AS (
    SELECT player_name, unnest(range(min(season), 2023)) AS s FROM facts GROUP BY player_name
), snapshots AS (
    SELECT player_name, s, count(*) AS size, max(season) = s AS is_active,
        first(pts ORDER BY season) AS first_pts, last(pts ORDER BY season) AS last_pts,
        CASE WHEN last_pts > 20 THEN 'star' WHEN last_pts > 15 THEN 'good'
            WHEN last_pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class
    FROM spine JOIN facts USING (player_name) WHERE season <= s
    GROUP BY player_name, s
), totals AS (
    SELECT player_name, sum(size)::BIGINT AS history_rows, count(*) FILTER (opens AND s <= 2021) AS versions
    FROM (
        SELECT *, scoring_class || is_active IS DISTINCT FROM lag(scoring_class || is_active) OVER career AS opens
        FROM snapshots WINDOW career AS (PARTITION BY player_name ORDER BY s)
    )
    GROUP BY player_name
), growth AS (
    SELECT player_name, if(first_pts = 0, 0, last_pts::DOUBLE / first_pts)::FLOAT AS diff,
        row_number() OVER (ORDER BY diff DESC NULLS FIRST, player_name)::INT AS place
    FROM snapshots WHERE s = 2001
)
SELECT player_name, scoring_class, is_active, history_rows, versions, diff, if(place <= 5, place, NULL) AS place
FROM snapshots JOIN totals USING (player_name) LEFT JOIN growth USING (player_name)
WHERE s = 2022
