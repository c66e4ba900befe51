-- The (player_name, season) pairs of the feed that have a null part or more than one row.
SELECT player_name, season, count(*) AS row_count, count(DISTINCT record_id) AS record_count,
    if(player_name IS NULL OR season IS NULL, 'null_key', 'repeated_key') AS problem
FROM player_seasons GROUP BY player_name, season HAVING row_count > 1 OR problem = 'null_key'
