-- The stored snapshots with an activity flag that only the newest season has.
SELECT player_name, current_season, scoring_class, years_since_last_season,
    if(current_season = max(current_season) OVER (), years_since_last_season = 0, NULL) AS is_active
FROM player_snapshots
