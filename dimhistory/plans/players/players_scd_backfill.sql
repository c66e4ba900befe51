-- Runs of equal class and activity among the stored snapshots through 2021.
WITH runs AS (
    SELECT player_name, scoring_class, is_active, min(current_season) AS start_season, max(current_season) AS end_season
    FROM (
        SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY current_season)
            - row_number() OVER (PARTITION BY player_name, scoring_class, is_active ORDER BY current_season) AS run
        FROM player_snapshots WHERE current_season <= 2021
    )
    GROUP BY player_name, scoring_class, is_active, run
)
SELECT *, 2021 AS current_season FROM runs
