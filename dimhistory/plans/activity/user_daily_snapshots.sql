-- Every user's snapshot of every day, from all their events up to it.
WITH taken AS (
    SELECT *, ts::DATE AS day FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, snapshot_day, count(*) AS history_size, last(event_id ORDER BY ts, event_id) AS last_event_id,
    avg(value) FILTER (isfinite(value)) AS mean_value, (snapshot_day - max(day))::INT AS days_idle,
    snapshot_day = max(day) AS is_active
FROM (SELECT *, day + unnest(range((SELECT max(day) FROM taken) - day + 1))::INT AS snapshot_day FROM taken)
GROUP BY user_id, snapshot_day
