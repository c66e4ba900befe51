-- For each actor id, the least and the number of the ids it can reach through shared names.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT actorid, actor FROM actor_films WHERE actorid IS NOT NULL
), reach AS (
    SELECT actorid, actorid AS other FROM pairs
    UNION
    SELECT r.actorid, b.actorid FROM reach r JOIN pairs a ON a.actorid = r.other JOIN pairs b ON b.actor = a.actor
)
SELECT actorid, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size FROM reach GROUP BY actorid
