-- Receipts, mean lines and value per receipt and carrier-bag attach rate per store and month.
WITH o AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) AS rn
        FROM sales_orders) WHERE rn = 1
), l AS (SELECT DISTINCT * FROM sales_lines WHERE is_return = 0 AND is_return_sn = 0),
j AS (SELECT l.*, o.store, o.seller_id, o.created_at FROM l JOIN o USING (order_id))
SELECT store, date_trunc('month', created_at)::DATE AS month, count(DISTINCT order_id) AS orders,
       count(*) / count(DISTINCT order_id) AS mean_lines,
       CAST(sum(line_total) AS DOUBLE) / count(DISTINCT order_id) AS mean_value,
       count(DISTINCT CASE WHEN item_id = 210001 THEN order_id END) / count(DISTINCT order_id) AS bag_rate
FROM j GROUP BY ALL
