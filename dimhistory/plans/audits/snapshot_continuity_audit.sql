-- The stored player snapshots that lack a successor, rewrite their history or miscount idle seasons.
WITH snapshots AS (
    SELECT player_name, current_season, years_since_last_season, coalesce(season_stats, []) AS stats
    FROM player_snapshots
)
SELECT player_name, current_season, 'missing_next' AS problem
FROM snapshots s ANTI JOIN snapshots n ON n.player_name = s.player_name AND n.current_season = s.current_season + 1
WHERE current_season < (SELECT max(current_season) FROM snapshots)
UNION ALL
SELECT s.player_name, s.current_season, 'history_rewritten'
FROM snapshots s JOIN snapshots p ON p.player_name = s.player_name AND p.current_season = s.current_season - 1
WHERE s.stats[1:len(p.stats)] IS DISTINCT FROM p.stats
UNION ALL
SELECT player_name, current_season, 'wrong_counter' FROM snapshots
WHERE (years_since_last_season = current_season - list_max([e.season FOR e IN stats])) IS NOT TRUE
