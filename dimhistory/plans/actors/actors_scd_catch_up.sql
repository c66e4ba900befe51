-- The stored versions after upserts of 2019 to 2022, folded over each actor's list of versions.
WITH RECURSIVE loads AS (
    SELECT 2018 AS loaded, actorid, list(v) FILTER (v.start_year IS NOT NULL) AS versions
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
            FROM loads WHERE loaded < 2022
        ) l
        LEFT JOIN actor_snapshots s ON s.actorid = l.actorid AND s.current_year = loaded + 1
    )
)
SELECT unnest(versions, recursive := true) FROM loads WHERE loaded = 2022
