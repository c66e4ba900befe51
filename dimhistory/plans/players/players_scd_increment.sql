-- The runs through 2021, extended or followed by the snapshots of 2022.
WITH runs AS (
    SELECT player_name, scoring_class, is_active, min(current_season) AS start_season, max(current_season) AS end_season
    FROM (
        SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY current_season)
            - row_number() OVER (PARTITION BY player_name, scoring_class, is_active ORDER BY current_season) AS run
        FROM player_snapshots WHERE current_season <= 2021
    )
    GROUP BY player_name, scoring_class, is_active, run
), pieces AS (
    SELECT * FROM runs
    UNION ALL
    SELECT s.player_name, s.scoring_class, s.is_active, coalesce(r.start_season, 2022), 2022
    FROM player_snapshots s
    LEFT JOIN runs r ON r.player_name = s.player_name AND r.end_season = 2021
        AND r.scoring_class IS NOT DISTINCT FROM s.scoring_class AND r.is_active IS NOT DISTINCT FROM s.is_active
    WHERE s.current_season = 2022
)
SELECT player_name, scoring_class, is_active, start_season, max(end_season) AS end_season, 2022 AS current_season
FROM pieces GROUP BY player_name, scoring_class, is_active, start_season
