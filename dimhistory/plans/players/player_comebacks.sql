-- Facts that follow the player's previous one after at least one idle season.
WITH facts AS (
    SELECT * FROM player_seasons
    WHERE player_name IS NOT NULL AND season IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_name, season ORDER BY record_id DESC) = 1
), classed AS (
    SELECT player_name, season, pts,
        CASE WHEN pts > 20 THEN 'star' WHEN pts > 15 THEN 'good' WHEN pts > 10 THEN 'average' ELSE 'bad' END AS class
    FROM facts
)
SELECT a.player_name, a.season AS return_season, a.season - b.season - 1 AS idle_seasons,
    b.pts AS pts_before, a.pts AS pts_after, b.class AS class_before, a.class AS class_after
FROM classed a ASOF JOIN classed b ON b.player_name = a.player_name AND a.season > b.season
WHERE a.season - b.season > 1
