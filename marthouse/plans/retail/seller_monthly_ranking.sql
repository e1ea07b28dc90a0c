-- Sellers ranked by revenue within each store and month.
WITH o AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) AS rn
        FROM sales_orders) WHERE rn = 1
), l AS (SELECT DISTINCT * FROM sales_lines WHERE is_return = 0 AND is_return_sn = 0),
j AS (SELECT l.*, o.store, o.seller_id, o.created_at FROM l JOIN o USING (order_id))
SELECT month, store, seller_id, CAST(revenue AS DOUBLE) AS revenue,
       CAST(rank() OVER (PARTITION BY month, store ORDER BY revenue DESC) AS INTEGER) AS rank
FROM (SELECT date_trunc('month', created_at)::DATE AS month, store, seller_id, sum(line_total) AS revenue
      FROM j WHERE seller_id IS NOT NULL GROUP BY ALL)
