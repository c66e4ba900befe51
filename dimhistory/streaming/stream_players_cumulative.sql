-- Each player's snapshot as of the greatest season of all facts.
WITH facts AS (
    SELECT * FROM player_seasons
    WHERE player_name IS NOT NULL AND season IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_name, season ORDER BY record_id DESC) = 1
)
SELECT player_name, (SELECT max(season) FROM facts) AS current_season,
    string_agg(season::TEXT, ',' ORDER BY season) AS seasons, arg_max(college, season) AS college,
    last(pts ORDER BY season) AS last_pts,
    CASE WHEN last_pts > 20 THEN 'star' WHEN last_pts > 15 THEN 'good' WHEN last_pts > 10 THEN 'average' ELSE 'bad' END
        AS scoring_class,
    (SELECT max(season) FROM facts) - max(season) AS years_since_last_season,
    (SELECT max(season) FROM facts) = max(season) AS is_active
FROM facts GROUP BY player_name
