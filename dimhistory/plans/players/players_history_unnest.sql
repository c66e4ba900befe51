-- Every element of every stored history array.
SELECT player_name, current_season, ordinal, e.season, e.gp, e.pts, e.reb, e.ast
FROM (
    SELECT player_name, current_season, generate_subscripts(season_stats, 1)::INT AS ordinal, unnest(season_stats) AS e
    FROM player_snapshots
)
