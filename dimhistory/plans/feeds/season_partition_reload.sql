-- The season facts of the first load, with season 2018 taken from all records.
SELECT player_name, season, record_id, gp, pts, reb, ast FROM player_seasons
WHERE player_name IS NOT NULL AND season IS NOT NULL AND (season = 2018 OR recorded_at < TIMESTAMP '2019-01-01')
QUALIFY row_number() OVER (PARTITION BY player_name, season ORDER BY record_id DESC) = 1
