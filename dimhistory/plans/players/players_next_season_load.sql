-- The snapshot of the season after the last stored one.
WITH facts AS (
    SELECT * FROM player_seasons
    WHERE player_name IS NOT NULL AND season IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_name, season ORDER BY record_id DESC) = 1
), due AS (
    SELECT coalesce((SELECT max(current_season) + 1 FROM player_snapshots), (SELECT min(season) FROM facts)) AS season
), sides AS (
    SELECT true AS played, player_name, height, college, country, draft_year, draft_round, draft_number,
        1 AS elements, season, pts, 0 AS idle,
        CASE WHEN pts > 20 THEN 'star' WHEN pts > 15 THEN 'good' WHEN pts > 10 THEN 'average' ELSE 'bad' END AS class
    FROM facts WHERE season = (SELECT season FROM due)
    UNION ALL
    SELECT false, player_name, height, college, country, draft_year, draft_round, draft_number,
        coalesce(len(season_stats), 0), season_stats[-1].season, season_stats[-1].pts,
        coalesce(years_since_last_season + 1, 1), scoring_class
    FROM player_snapshots WHERE current_season = (SELECT season - 1 FROM due)
)
SELECT player_name,
    arg_max(height, played::INT) AS height,
    arg_max(college, played::INT) AS college,
    arg_max(country, played::INT) AS country,
    arg_max(draft_year, played::INT) AS draft_year,
    arg_max(draft_round, played::INT) AS draft_round,
    arg_max(draft_number, played::INT) AS draft_number,
    sum(elements)::INT AS history_size,
    last(season ORDER BY played) AS last_season, last(pts ORDER BY played) AS last_pts,
    last(class ORDER BY played) AS scoring_class, last(idle ORDER BY played) AS years_since_last_season,
    bool_or(played) AS is_active, (SELECT season FROM due) AS current_season
FROM sides GROUP BY player_name
