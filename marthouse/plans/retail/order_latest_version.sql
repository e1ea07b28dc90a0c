-- The latest version of each order.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) AS rn
    FROM sales_orders) WHERE rn = 1
