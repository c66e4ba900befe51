-- Career figures from the unnested histories of the newest season.
WITH latest AS (
    SELECT * FROM player_snapshots QUALIFY current_season = max(current_season) OVER ()
), elements AS (
    SELECT player_name, unnest(season_stats) AS e FROM latest
)
SELECT player_name, count(e)::INT AS seasons, coalesce(sum(e.gp), 0)::BIGINT AS games,
    sum(e.pts::DOUBLE * e.gp) / nullif(sum(e.gp) FILTER (e.pts IS NOT NULL), 0) AS pts_per_game,
    max(e.pts) AS best_pts,
    first(e.season ORDER BY e.pts DESC, e.season NULLS LAST) FILTER (e.pts IS NOT NULL) AS best_season
FROM latest LEFT JOIN elements USING (player_name)
GROUP BY player_name
