-- Each snapshot beside the same player's previous one.
SELECT s.player_name, s.current_season, s.scoring_class, s.is_active,
    p.scoring_class AS previous_scoring_class, p.is_active AS previous_is_active,
    (p.player_name IS NOT NULL
        AND (s.scoring_class IS DISTINCT FROM p.scoring_class OR s.is_active IS DISTINCT FROM p.is_active)
    )::INT AS change_indicator
FROM player_snapshots s
ASOF LEFT JOIN player_snapshots p ON p.player_name = s.player_name AND s.current_season > p.current_season
