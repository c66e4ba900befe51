-- The stored snapshots with an activity flag that follows the idle counter.
SELECT player_name, current_season, scoring_class, years_since_last_season, len(season_stats)::INT AS history_size,
    repaired AS is_active, repaired IS DISTINCT FROM s.is_active AS was_changed
FROM (SELECT *, coalesce(years_since_last_season = 0, is_active) AS repaired FROM player_snapshots) s
