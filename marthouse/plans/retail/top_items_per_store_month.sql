-- Five best-selling items by revenue per store and month.
WITH o AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) AS rn
        FROM sales_orders) WHERE rn = 1
), l AS (SELECT DISTINCT * FROM sales_lines WHERE is_return = 0 AND is_return_sn = 0),
j AS (SELECT l.*, o.store, o.seller_id, o.created_at FROM l JOIN o USING (order_id))
SELECT store, month, CAST(position AS INTEGER) AS position, item_id, CAST(revenue AS DOUBLE) AS revenue
FROM (SELECT *, row_number() OVER (PARTITION BY store, month ORDER BY revenue DESC, item_id) AS position
      FROM (SELECT store, date_trunc('month', created_at)::DATE AS month, item_id, sum(line_total) AS revenue
            FROM j WHERE item_id IS NOT NULL GROUP BY ALL))
WHERE position <= 5
