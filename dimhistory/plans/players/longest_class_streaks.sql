-- Each player's longest run of consecutive played seasons in each class.
WITH facts AS (
    SELECT * FROM player_seasons
    WHERE player_name IS NOT NULL AND season IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_name, season ORDER BY record_id DESC) = 1
), classed AS (
    SELECT player_name, season, pts,
        CASE WHEN pts > 20 THEN 'star' WHEN pts > 15 THEN 'good' WHEN pts > 10 THEN 'average' ELSE 'bad' END AS class
    FROM facts
), runs AS (
    SELECT player_name, class AS scoring_class, min(season) AS start_season, max(season) AS end_season,
        count(*)::INT AS seasons
    FROM (SELECT *, season - row_number() OVER (PARTITION BY player_name, class ORDER BY season) AS run FROM classed)
    GROUP BY player_name, class, run
)
SELECT *, (count(*) OVER (PARTITION BY player_name, scoring_class))::INT AS streaks FROM runs
QUALIFY row_number() OVER (PARTITION BY player_name, scoring_class ORDER BY seasons DESC, start_season) = 1
