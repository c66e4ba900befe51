-- The snapshots that the stored table lacks, from the player's nearest rows before and after.
WITH missing AS (
    SELECT player_name,
        unnest(range(min(current_season), (SELECT max(current_season) FROM player_snapshots) + 1))::INT AS season
    FROM player_snapshots GROUP BY player_name
    EXCEPT
    SELECT player_name, current_season FROM player_snapshots
), framed AS (
    SELECT m.season, b.*,
        [e FOR e IN coalesce(a.season_stats, []) IF e.season > b.current_season AND e.season <= m.season] AS missed
    FROM missing m
    ASOF JOIN player_snapshots b ON b.player_name = m.player_name AND m.season > b.current_season
    ASOF LEFT JOIN player_snapshots a ON a.player_name = m.player_name AND m.season < a.current_season
)
SELECT player_name, season AS current_season, (coalesce(len(season_stats), 0) + len(missed))::INT AS history_size,
    CASE WHEN len(missed) = 0 THEN scoring_class WHEN missed[-1].pts > 20 THEN 'star'
        WHEN missed[-1].pts > 15 THEN 'good' WHEN missed[-1].pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
    season - if(len(missed) = 0, f.current_season - coalesce(years_since_last_season, 0), missed[-1].season)
        AS years_since_last_season,
    coalesce(missed[-1].season = season, false) AS is_active
FROM framed f
