-- Store plans per month with gross actual revenue and orders; plans decide the rows.
WITH o AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) AS rn
        FROM sales_orders) WHERE rn = 1
), l AS (SELECT DISTINCT * FROM sales_lines WHERE is_return = 0 AND is_return_sn = 0), p AS (
    SELECT last_day(plan_date) AS month_end, store, coalesce(sum(revenue), 0) AS plan_revenue,
           coalesce(sum(checks), 0) AS plan_checks
    FROM sales_plans WHERE plan_level = 'store' GROUP BY ALL
), a AS (
    SELECT last_day(o.created_at) AS month_end, o.store, sum(l.line_total) AS fact_revenue,
           count(DISTINCT order_id) AS fact_orders
    FROM l JOIN o USING (order_id) GROUP BY ALL
)
SELECT p.month_end, p.store, CAST(p.plan_revenue AS DOUBLE) AS plan_revenue,
       CAST(p.plan_checks AS BIGINT) AS plan_checks,
       CAST(coalesce(a.fact_revenue, 0) AS DOUBLE) AS fact_revenue,
       CAST(coalesce(a.fact_orders, 0) AS BIGINT) AS fact_orders
FROM p LEFT JOIN a ON a.month_end = p.month_end AND a.store = p.store
