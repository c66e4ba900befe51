-- Each snapshot with the last later one of equal attributes that has all its elements.
WITH snapshots AS (
    SELECT player_name, current_season,
        to_json([height, college, country, draft_year, draft_round, draft_number]) AS attributes,
        coalesce([to_json(e)::VARCHAR FOR e IN season_stats IF e IS NOT NULL], []) AS elements,
        current_season >= max(current_season) OVER () - 3 AS is_recent
    FROM player_snapshots
), covered AS (
    SELECT s.player_name, s.current_season, s.is_recent, max(later.current_season) AS covered_by
    FROM snapshots s LEFT JOIN snapshots later
        ON later.player_name = s.player_name AND later.attributes = s.attributes AND NOT s.is_recent
        AND later.current_season > s.current_season AND list_has_all(later.elements, s.elements)
    GROUP BY ALL
)
SELECT player_name, current_season,
    CASE WHEN is_recent THEN 'recent' WHEN covered_by IS NOT NULL THEN 'expired' ELSE 'retained' END AS outcome,
    covered_by
FROM covered
