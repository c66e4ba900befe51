-- The five highest ratios of latest to first points in the 2001 snapshot, unknown ones first.
SELECT player_name, season_stats[1].pts AS first_season_pts, season_stats[-1].pts AS last_season_pts,
    if(first_season_pts = 0, 0, last_season_pts / first_season_pts)::FLOAT AS diff
FROM player_snapshots WHERE current_season = 2001
QUALIFY row_number() OVER (ORDER BY diff DESC NULLS FIRST, player_name) <= 5
