-- What each of six load requests does, with the upserts folded over each actor's list of versions.
WITH RECURSIVE requests AS (
    SELECT 0 AS request_no, NULL::INT AS load_year, '' AS outcome, coalesce(max(current_year), 2018) AS loaded
    FROM actor_versions
    UNION ALL
    SELECT request_no + 1, y,
        CASE WHEN y <= loaded THEN 'skipped' WHEN y = loaded + 1 THEN 'applied' ELSE 'rejected' END,
        if(y = loaded + 1, y, loaded)
    FROM (SELECT *, [2019, 2020, 2020, 2022, 2021, 2022][request_no + 1] AS y FROM requests) WHERE y IS NOT NULL
), loads AS (
    SELECT (SELECT min(loaded) FROM requests) AS loaded, actorid,
        list(v) FILTER (v.start_year IS NOT NULL) AS versions
    FROM (SELECT actorid FROM actor_versions UNION SELECT actorid FROM actor_snapshots)
    LEFT JOIN actor_versions v USING (actorid)
    GROUP BY actorid
    UNION ALL
    SELECT y, actorid, CASE
        WHEN NOT arrived THEN versions
        WHEN target IN [v.start_year FOR v IN versions]
            THEN [if(v.start_year = target, struct_update(v, end_year := y, current_year := y), v) FOR v IN versions]
        ELSE list_append(versions, struct_pack(
            actor, actorid, quality_class, is_active, start_year := y, end_year := y, current_year := y))
        END
    FROM (
        SELECT l.actorid, versions, s.actor, s.quality_class, s.is_active, s.actorid IS NOT NULL AS arrived,
            loaded + 1 AS y,
            if(o.quality_class IS NOT DISTINCT FROM s.quality_class AND o.is_active IS NOT DISTINCT FROM s.is_active,
                coalesce(o.start_year, y), y) AS target
        FROM (
            SELECT *, list_max([
                {'start_year': v.start_year, 'quality_class': v.quality_class, 'is_active': v.is_active}
                FOR v IN versions IF v.end_year = loaded AND v.current_year = loaded
            ]) AS o
            FROM loads WHERE loaded < (SELECT max(loaded) FROM requests)
        ) l
        LEFT JOIN actor_snapshots s ON s.actorid = l.actorid AND s.current_year = loaded + 1
    )
), counted AS (
    SELECT *, (SELECT coalesce(sum(len(versions)), 0)::BIGINT FROM loads l WHERE l.loaded = r.loaded) AS size,
        (SELECT count(*) FROM actor_snapshots WHERE current_year = load_year AND outcome = 'applied') AS arrived
    FROM requests r
)
SELECT request_no, load_year, outcome, arrived - inserted AS extended, inserted, size AS versions
FROM (SELECT *, size - lag(size) OVER (ORDER BY request_no) AS inserted FROM counted) WHERE request_no > 0
