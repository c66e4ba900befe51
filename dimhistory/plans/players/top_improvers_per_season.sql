-- The five highest ratios of latest to first points among each season's active players.
WITH ratios AS (
    SELECT current_season, player_name,
        season_stats[1].pts AS first_season_pts, season_stats[-1].pts AS last_season_pts,
        if(first_season_pts = 0, 0, last_season_pts / first_season_pts)::FLOAT AS diff
    FROM player_snapshots WHERE years_since_last_season = 0
)
SELECT current_season, (row_number() OVER (PARTITION BY current_season ORDER BY diff DESC, player_name))::INT AS place,
    player_name, first_season_pts, last_season_pts, diff
FROM ratios WHERE first_season_pts IS NOT NULL AND last_season_pts IS NOT NULL
QUALIFY place <= 5
