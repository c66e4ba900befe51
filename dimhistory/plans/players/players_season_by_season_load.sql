-- Every player's snapshot of every season, with an activity flag that lags by one season.
WITH facts AS (
    SELECT * FROM player_seasons
    WHERE player_name IS NOT NULL AND season IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_name, season ORDER BY record_id DESC) = 1
), spine AS (
    SELECT player_name, unnest(range(min(season), (SELECT max(season) FROM facts) + 1))::INT AS current_season
    FROM facts GROUP BY player_name
), snapshots AS (
    SELECT s.player_name, current_season, count(*)::INT AS history_size, last(pts ORDER BY season) AS pts,
        current_season - max(season) AS years_since_last_season,
        current_season = min(season) OR bool_or(season = current_season - 1) AS is_active
    FROM spine s JOIN facts f ON f.player_name = s.player_name AND season <= current_season
    GROUP BY s.player_name, current_season
)
SELECT player_name, current_season, history_size,
    CASE WHEN pts > 20 THEN 'star' WHEN pts > 15 THEN 'good' WHEN pts > 10 THEN 'average' ELSE 'bad' END
        AS scoring_class,
    years_since_last_season, is_active
FROM snapshots
