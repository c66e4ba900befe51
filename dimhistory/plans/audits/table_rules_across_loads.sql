-- The four deliveries of each table, worked out from its valid earlier, valid latest and invalid rows.
WITH sources AS (
    SELECT 'players' AS table_name, current_season AS period, scoring_class AS label FROM player_snapshots
    UNION ALL SELECT 'actors', current_year, quality_class FROM actor_snapshots
    UNION ALL SELECT 'actors_scd', start_year, quality_class FROM actor_versions
), marked AS (
    SELECT table_name, coalesce(label IN ('star', 'good', 'average', 'bad'), true) AS is_valid,
        period = max(period) OVER (PARTITION BY table_name) AS is_latest
    FROM sources
), sizes AS (
    SELECT table_name, count(*) FILTER (is_valid AND NOT is_latest) AS earlier,
        count(*) FILTER (is_valid AND is_latest) AS latest, count(*) FILTER (NOT is_valid) AS invalid
    FROM (VALUES ('players'), ('actors'), ('actors_scd')) targets (table_name) LEFT JOIN marked USING (table_name)
    GROUP BY table_name
), deliveries (table_name, delivery_no, offered_rows, invalid_rows, clashing_rows, stored_rows) AS (
    SELECT table_name, 1, earlier, 0, 0, earlier FROM sizes
    UNION ALL SELECT table_name, 2, latest + invalid, invalid, 0, earlier + if(invalid = 0, latest, 0) FROM sizes
    UNION ALL SELECT table_name, 3, latest, 0, if(invalid = 0, latest, 0), earlier + latest FROM sizes
    UNION ALL SELECT table_name, 4, latest, 0, latest, earlier + latest FROM sizes
)
SELECT table_name, delivery_no,
    CASE WHEN invalid_rows > 0 THEN 'unknown_label' WHEN clashing_rows > 0 THEN 'repeated_key'
        ELSE 'appended' END AS outcome,
    offered_rows, invalid_rows, clashing_rows, stored_rows
FROM deliveries
