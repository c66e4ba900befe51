-- Every known player's status in every season, counted.
WITH facts AS (
    SELECT * FROM player_seasons
    WHERE player_name IS NOT NULL AND season IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_name, season ORDER BY record_id DESC) = 1
), spine AS (
    SELECT list(season) AS played, min(season) AS debut,
        unnest(range(min(season), (SELECT max(season) FROM facts) + 1))::INT AS season
    FROM facts GROUP BY player_name
), flags AS (
    SELECT season, season = debut AS is_new, season IN played AS plays, season - 1 IN played AS did_play FROM spine
)
SELECT season, count(*) FILTER (is_new) AS new_players, count(*) FILTER (plays AND did_play) AS continuing,
    count(*) FILTER (plays AND NOT did_play AND NOT is_new) AS returned,
    count(*) FILTER (did_play AND NOT plays) AS just_left, count(*) FILTER (NOT did_play AND NOT plays) AS still_idle
FROM flags GROUP BY season
