-- Distinct users of the last 1, 7 and 28 days and of all days, for every day.
WITH active AS (
    SELECT DISTINCT user_id, ts::DATE AS day FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT day + age AS snapshot_day, count(DISTINCT user_id) FILTER (age < 1) AS daily_users,
    count(DISTINCT user_id) FILTER (age < 7) AS weekly_users,
    count(DISTINCT user_id) FILTER (age < 28) AS monthly_users, count(DISTINCT user_id) AS known_users
FROM (SELECT *, unnest(range((SELECT max(day) FROM active) - day + 1))::INT AS age FROM active)
GROUP BY snapshot_day
