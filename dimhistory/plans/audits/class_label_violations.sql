-- The stored rows whose class is none of the declared labels.
SELECT * FROM (
    SELECT 'player_snapshots' AS table_name, player_name AS entity, current_season AS period, scoring_class AS label
    FROM player_snapshots
    UNION ALL SELECT 'actor_snapshots', actorid, current_year, quality_class FROM actor_snapshots
    UNION ALL SELECT 'actor_versions', actorid, start_year, quality_class FROM actor_versions
)
WHERE label NOT IN ('star', 'good', 'average', 'bad')
