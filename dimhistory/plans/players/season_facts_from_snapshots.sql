-- Each player's seasons once, from the last place at which the stored arrays hold them.
SELECT player_name, e.season, e.gp, e.pts, e.reb, e.ast
FROM (
    SELECT player_name, current_season, generate_subscripts(season_stats, 1) AS place, unnest(season_stats) AS e
    FROM player_snapshots
)
WHERE e.season IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_name, e.season ORDER BY current_season DESC, place DESC) = 1
