-- The snapshots through 2018 that differ between the first load and a rebuild from all records.
WITH facts AS (
    SELECT * FROM (
        SELECT 'old' AS side, * FROM player_seasons WHERE recorded_at < TIMESTAMP '2019-01-01'
        UNION ALL
        SELECT 'new', * FROM player_seasons
    )
    WHERE player_name IS NOT NULL AND season IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY side, player_name, season ORDER BY record_id DESC) = 1
), snapshots AS (
    SELECT side, player_name, current_season, count(*)::INT AS size, max(season) = current_season AS active,
        last(pts ORDER BY season) AS p,
        CASE WHEN p > 20 THEN 'star' WHEN p > 15 THEN 'good' WHEN p > 10 THEN 'average' ELSE 'bad' END AS class
    FROM (SELECT *, unnest(range(season, 2018 + 1))::INT AS current_season FROM facts)
    GROUP BY side, player_name, current_season
)
SELECT n.player_name, n.current_season, if(o.side IS NULL, 'added', 'revised') AS outcome,
    o.size AS old_size, o.active AS old_active, o.class AS old_class,
    n.size AS new_size, n.active AS new_active, n.class AS new_class
FROM (SELECT * FROM snapshots WHERE side = 'new') n
LEFT JOIN (SELECT * FROM snapshots WHERE side = 'old') o USING (player_name, current_season)
WHERE o.side IS NULL OR o.size <> n.size OR o.active <> n.active OR o.class <> n.class
