-- The (id, name) pairs that share their id or their name with another pair.
SELECT actorid, actor, count(*) OVER (PARTITION BY actorid) AS names_of_id,
    count(*) OVER (PARTITION BY actor) AS ids_of_name, count(DISTINCT record_id) AS record_count
FROM actor_films WHERE actorid IS NOT NULL AND actor IS NOT NULL
GROUP BY actorid, actor
QUALIFY names_of_id > 1 OR ids_of_name > 1
