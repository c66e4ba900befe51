-- Each film with the values of its newest credit, numbered by the load that first had it and then by id.
WITH complete AS (
    SELECT *, min(recorded_at) OVER (PARTITION BY filmid) AS first_recorded
    FROM actor_films WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND year IS NOT NULL
), credits AS (
    SELECT * FROM complete QUALIFY row_number() OVER (PARTITION BY actorid, filmid ORDER BY record_id DESC) = 1
), films AS (
    SELECT filmid, film, year, votes, rating, if(first_recorded < '2019-01-01', 1, 2) AS added_in_load
    FROM credits QUALIFY row_number() OVER (PARTITION BY filmid ORDER BY record_id DESC) = 1
)
SELECT row_number() OVER (ORDER BY added_in_load, filmid) AS film_key, filmid, f.film, f.year, f.votes, f.rating,
    count(*) AS cast_size,
    count(*) FILTER (
        c.film IS DISTINCT FROM f.film OR c.year <> f.year
        OR c.votes IS DISTINCT FROM f.votes OR c.rating IS DISTINCT FROM f.rating
    ) AS disagreeing_credits,
    added_in_load
FROM films f JOIN credits c USING (filmid)
GROUP BY filmid, f.film, f.year, f.votes, f.rating, added_in_load
