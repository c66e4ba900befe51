-- Every player's snapshot of every season, from all their facts up to it.
WITH facts AS (
    SELECT * FROM player_seasons
    WHERE player_name IS NOT NULL AND season IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_name, season ORDER BY record_id DESC) = 1
), spine AS (
    SELECT player_name, unnest(range(min(season), (SELECT max(season) FROM facts) + 1))::INT AS current_season
    FROM facts GROUP BY player_name
)
SELECT s.player_name, current_season,
    arg_max(height, season) AS height,
    arg_max(college, season) AS college,
    arg_max(country, season) AS country,
    arg_max(draft_year, season) AS draft_year,
    arg_max(draft_round, season) AS draft_round,
    arg_max(draft_number, season) AS draft_number,
    string_agg(season::TEXT, ',' ORDER BY season) AS seasons,
    last(gp ORDER BY season) AS last_gp, last(pts ORDER BY season) AS last_pts,
    last(reb ORDER BY season) AS last_reb, last(ast ORDER BY season) AS last_ast,
    CASE WHEN last_pts > 20 THEN 'star' WHEN last_pts > 15 THEN 'good' WHEN last_pts > 10 THEN 'average' ELSE 'bad' END
        AS scoring_class,
    current_season - max(season) AS years_since_last_season, current_season = max(season) AS is_active
FROM spine s JOIN facts f ON f.player_name = s.player_name AND season <= current_season
GROUP BY s.player_name, current_season
