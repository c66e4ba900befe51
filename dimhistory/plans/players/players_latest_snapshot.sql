-- Class and activity in the newest stored season.
SELECT player_name, current_season, scoring_class, is_active FROM player_snapshots
QUALIFY current_season = max(current_season) OVER ()
