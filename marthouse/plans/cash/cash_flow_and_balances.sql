-- Dense daily cash statement: every day x org x category x flow type, plus the
-- org's opening and closing balances; some categories relabelled operating.
WITH bounds AS (
    SELECT DATE '2024-12-31' AS first_day,
           greatest((SELECT max(moved_at)::DATE FROM cash_movements),
                    (SELECT max(snapshot_at)::DATE FROM cash_balances)) AS last_day
),
moves AS (
    SELECT * FROM cash_movements
    QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY moved_at) = 1
),
categorised AS (
    SELECT m.*,
           CASE WHEN m.article = 'Internal transfer of funds' THEN m.article
                WHEN a.root_name IS NOT NULL THEN a.root_name
                ELSE 'unknown' END AS category
    FROM moves m
    LEFT JOIN fin_articles a ON a.article_id = m.article_id AND a.chart = 'cash'
),
flows AS (
    SELECT CAST(moved_at AS DATE) AS day, org, category,
           coalesce(sum(amount) FILTER (WHERE is_inflow), 0) AS inflow,
           coalesce(sum(amount) FILTER (WHERE NOT is_inflow), 0) AS outflow
    FROM categorised
    WHERE is_inflow IS NOT NULL AND amount IS NOT NULL
    GROUP BY 1, 2, 3
),
flow_rows AS (
    SELECT day, org, category, 'inflow' AS flow_type, inflow AS amount FROM flows
    UNION ALL SELECT day, org, category, 'outflow', outflow FROM flows
    UNION ALL SELECT day, org, category, 'net', inflow - outflow FROM flows
),
days AS (
    SELECT CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
    FROM bounds
),
orgs AS (SELECT org FROM cash_movements UNION SELECT org FROM cash_balances),
categories AS (SELECT DISTINCT category FROM categorised),
types AS (SELECT unnest(['inflow', 'outflow', 'net']) AS flow_type),
dense AS (
    SELECT d.day, c.category, o.org, t.flow_type, coalesce(f.amount, 0)::DOUBLE AS amount
    FROM days d CROSS JOIN orgs o CROSS JOIN categories c CROSS JOIN types t
    LEFT JOIN flow_rows f ON f.day = d.day AND f.org = o.org AND f.category = c.category
                         AND f.flow_type = t.flow_type
),
accounts AS (
    SELECT org, CASE WHEN is_deposit THEN 'deposits' ELSE account END AS account FROM cash_balances
    UNION
    SELECT org, CASE WHEN is_deposit THEN 'deposits' ELSE account END FROM cash_movements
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
),
account_days AS (
    SELECT day, org,
           coalesce(lag(closing) OVER (PARTITION BY org, account ORDER BY day), 0) AS opening,
           closing
    FROM closing
),
balance_rows AS (
    SELECT day, 'opening' AS category, org, ' ' AS flow_type, sum(opening)::DOUBLE AS amount
    FROM account_days GROUP BY day, org
    UNION ALL
    SELECT day, 'closing', org, ' ', sum(closing)::DOUBLE FROM account_days GROUP BY day, org
),
stacked AS (SELECT * FROM dense UNION ALL SELECT * FROM balance_rows)
SELECT day,
       CASE WHEN category LIKE '%State duty%' OR category LIKE '%Deposit%'
                 OR category LIKE '%Single tax%' THEN 'operating' ELSE category END AS category,
       org, flow_type, amount
FROM stacked
