-- The scoring class of every season fact.
WITH facts AS (
    SELECT * FROM player_seasons
    WHERE player_name IS NOT NULL AND season IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_name, season ORDER BY record_id DESC) = 1
)
SELECT player_name, season, pts,
    CASE WHEN pts > 20 THEN 'star' WHEN pts > 15 THEN 'good' WHEN pts > 10 THEN 'average' ELSE 'bad' END
        AS scoring_class
FROM facts
