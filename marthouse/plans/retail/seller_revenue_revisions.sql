-- Every monthly report computed anew from the order versions known by then; rows that differ from the report before.
WITH dates AS (
    SELECT DISTINCT CAST(date_trunc('month', modified_at) + INTERVAL 1 MONTH AS DATE) AS report_date FROM sales_orders
),
known AS (
    SELECT d.report_date, o.* FROM dates d JOIN sales_orders o ON o.modified_at < d.report_date
    QUALIFY row_number() OVER (PARTITION BY d.report_date, o.order_id ORDER BY o.modified_at DESC) = 1
),
sold AS (
    SELECT order_id, sum(line_total) AS revenue
    FROM (SELECT DISTINCT * FROM sales_lines WHERE is_return = 0 AND is_return_sn = 0) GROUP BY order_id
),
figures AS (
    SELECT report_date, CAST(date_trunc('month', created_at) AS DATE) AS month, seller_id, count(*) AS orders,
           sum(revenue) AS revenue, sum(coalesce(certificate_amount, 0)) AS certificates
    FROM known JOIN sold USING (order_id) WHERE created_at IS NOT NULL GROUP BY ALL
),
filled AS (
    SELECT g.month, g.seller_id, d.report_date, coalesce(f.orders, 0) AS orders, coalesce(f.revenue, 0) AS revenue,
           coalesce(f.certificates, 0) AS certificates
    FROM (SELECT DISTINCT month, seller_id FROM figures) g CROSS JOIN dates d
    LEFT JOIN figures f ON f.month = g.month AND f.seller_id IS NOT DISTINCT FROM g.seller_id
        AND f.report_date = d.report_date
)
SELECT * FROM filled
WINDOW w AS (PARTITION BY month, seller_id ORDER BY report_date)
QUALIFY orders <> lag(orders, 1, 0) OVER w OR revenue <> lag(revenue, 1, 0) OVER w
     OR certificates <> lag(certificates, 1, 0) OVER w
