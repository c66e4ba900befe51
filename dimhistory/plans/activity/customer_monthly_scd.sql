-- Runs of months in which a customer's latest order priority and activity stay the same.
WITH taken AS (
    SELECT *, date_trunc('month', o_orderdate)::DATE AS month FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
), states AS (
    SELECT o_custkey, m, last(o_orderpriority ORDER BY o_orderdate, o_orderkey) AS priority, max(month) = m AS is_active
    FROM (
        SELECT *, unnest(generate_series(month, (SELECT max(month) FROM taken), INTERVAL 1 MONTH))::DATE AS m FROM taken
    )
    GROUP BY o_custkey, m
)
SELECT o_custkey, min(m) AS start_month, max(m) AS end_month, priority, is_active
FROM (
    SELECT *, row_number() OVER (PARTITION BY o_custkey ORDER BY m)
        - row_number() OVER (PARTITION BY o_custkey, priority, is_active ORDER BY m) AS run
    FROM states
)
GROUP BY o_custkey, priority, is_active, run
