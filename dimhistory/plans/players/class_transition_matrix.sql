-- Moves between scoring classes over consecutive played seasons.
WITH played AS (
    SELECT * FROM player_snapshots
    WHERE years_since_last_season = 0 AND scoring_class IN ('star', 'good', 'average', 'bad')
)
SELECT a.scoring_class AS from_class, b.scoring_class AS to_class, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY a.scoring_class) AS share
FROM played a JOIN played b ON b.player_name = a.player_name AND b.current_season = a.current_season + 1
GROUP BY a.scoring_class, b.scoring_class
