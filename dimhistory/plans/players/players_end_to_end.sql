-- The type-2 player history, rebuilt in full through 2022.
WITH facts AS (
    SELECT * FROM player_seasons
    WHERE player_name IS NOT NULL AND season IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_name, season ORDER BY record_id DESC) = 1
), spine AS (
    SELECT player_name, unnest(range(min(season), 2022 + 1))::INT AS current_season
    FROM facts GROUP BY player_name
), states AS (
    SELECT s.player_name, current_season AS y, season = current_season AS is_active,
        CASE WHEN pts > 20 THEN 'star' WHEN pts > 15 THEN 'good' WHEN pts > 10 THEN 'average' ELSE 'bad' END AS class
    FROM spine s ASOF JOIN facts f ON f.player_name = s.player_name AND s.current_season >= f.season
)
SELECT player_name, class AS scoring_class, is_active, min(y) AS start_season, max(y) AS end_season,
    2022 AS current_season
FROM (SELECT *, y - row_number() OVER (PARTITION BY player_name, class, is_active ORDER BY y) AS run FROM states)
GROUP BY player_name, class, is_active, run
