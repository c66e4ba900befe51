-- Rows, entities and periods of each input table.
WITH all_rows AS (
    SELECT 'player_seasons' AS source, player_name AS entity, season AS period FROM player_seasons
    UNION ALL SELECT 'actor_films', actorid, year FROM actor_films
    UNION ALL SELECT 'player_snapshots', player_name, current_season FROM player_snapshots
    UNION ALL SELECT 'actor_snapshots', actorid, current_year FROM actor_snapshots
    UNION ALL SELECT 'actor_versions', actorid, current_year FROM actor_versions
)
SELECT table_name, count(source) AS row_count, count(DISTINCT entity) AS entities,
    min(period) AS first_period, max(period) AS last_period,
    last_period - first_period + 1 - count(DISTINCT period) AS missing_periods
FROM unnest(['player_seasons', 'actor_films', 'player_snapshots', 'actor_snapshots', 'actor_versions']) t(table_name)
LEFT JOIN all_rows ON source = table_name
GROUP BY table_name
