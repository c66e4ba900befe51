-- Rows and period range of each feed, by what landing does with a row.
WITH feeds AS (
    SELECT 'player_seasons' AS feed, record_id, player_name AS entity, season::TEXT AS item, season AS period
    FROM player_seasons
    UNION ALL
    SELECT 'actor_films', record_id, actorid, filmid, year FROM actor_films
), judged AS (
    SELECT feed, period, CASE
        WHEN row_number() OVER (PARTITION BY feed, record_id) > 1 THEN 'repeated'
        WHEN entity IS NULL OR item IS NULL OR period IS NULL THEN 'incomplete'
        WHEN record_id < max(record_id) FILTER (period IS NOT NULL) OVER (PARTITION BY feed, entity, item)
            THEN 'superseded'
        ELSE 'accepted' END AS outcome
    FROM feeds
)
SELECT feed, outcome, count(*) AS row_count, min(period) AS first_period, max(period) AS last_period
FROM judged GROUP BY feed, outcome
