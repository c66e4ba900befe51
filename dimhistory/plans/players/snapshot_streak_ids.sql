-- Each snapshot's run of equal class and activity, and its place in that run.
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY current_season)
        - row_number() OVER (PARTITION BY player_name, scoring_class, is_active ORDER BY current_season) AS run
    FROM player_snapshots
), started AS (
    SELECT *, min(current_season) OVER (PARTITION BY player_name, scoring_class, is_active, run) AS began FROM marked
)
SELECT player_name, current_season,
    dense_rank() OVER (PARTITION BY player_name ORDER BY began) - 1 AS streak_identifier,
    (row_number() OVER (PARTITION BY player_name, began ORDER BY current_season))::INT AS streak_row
FROM started
