-- Total of each order's latest version against its lines.
WITH latest AS (
    SELECT * FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1
),
sums AS (
    SELECT order_id, count(*) AS lines, coalesce(sum(line_total) FILTER (WHERE is_return = 0), 0) AS lines_total
    FROM (SELECT DISTINCT * FROM sales_lines) GROUP BY order_id
)
SELECT order_id, o.order_total, coalesce(s.lines, 0) AS lines, coalesce(s.lines_total, 0) AS lines_total,
       o.order_total - coalesce(s.lines_total, 0) AS gap
FROM latest o FULL JOIN sums s USING (order_id)
