-- Receipts, lines, revenue and average receipt per store and day.
WITH o AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) AS rn
        FROM sales_orders) WHERE rn = 1
), l AS (SELECT DISTINCT * FROM sales_lines WHERE is_return = 0 AND is_return_sn = 0),
j AS (SELECT l.*, o.store, o.seller_id, o.created_at FROM l JOIN o USING (order_id))
SELECT store, CAST(created_at AS DATE) AS day, count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(sum(line_total) AS DOUBLE) AS revenue,
       CAST(sum(line_total) AS DOUBLE) / count(DISTINCT order_id) AS avg_receipt
FROM j GROUP BY ALL
