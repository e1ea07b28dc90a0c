-- Opening and closing balance of every merged account for every day from
-- 2024-12-31 to the last day seen in either table.
WITH bounds AS (
    SELECT DATE '2024-12-31' AS first_day,
           greatest((SELECT max(moved_at)::DATE FROM cash_movements),
                    (SELECT max(snapshot_at)::DATE FROM cash_balances)) AS last_day
),
accounts AS (
    SELECT org, CASE WHEN is_deposit THEN 'deposits' ELSE account END AS account FROM cash_balances
    UNION
    SELECT org, CASE WHEN is_deposit THEN 'deposits' ELSE account END FROM cash_movements
),
days AS (
    SELECT CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
    FROM bounds
),
snaps AS (
    SELECT org, CASE WHEN is_deposit THEN 'deposits' ELSE account END AS account,
           CAST(snapshot_at AS DATE) AS day, sum(balance) AS value
    FROM cash_balances, bounds
    WHERE CAST(snapshot_at AS DATE) BETWEEN first_day AND last_day
    GROUP BY 1, 2, 3
),
closing AS (
    SELECT d.day, a.org, a.account,
           coalesce(last_value(s.value IGNORE NULLS) OVER (
               PARTITION BY a.org, a.account ORDER BY d.day
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS closing
    FROM days d CROSS JOIN accounts a
    LEFT JOIN snaps s ON s.org = a.org AND s.account = a.account AND s.day = d.day
)
SELECT day, org, account,
       coalesce(lag(closing) OVER (PARTITION BY org, account ORDER BY day), 0)::DOUBLE AS opening,
       closing::DOUBLE AS closing
FROM closing
