-- Distinct known orders with at least one non-returned line, graded by volume.
WITH counted AS (
    SELECT count(DISTINCT l.order_id) AS order_count
    FROM sales_lines l
    WHERE l.is_return = 0 AND l.is_return_sn = 0
      AND l.order_id IN (SELECT order_id FROM sales_orders)
)
SELECT order_count,
       CASE WHEN order_count > 1000000 THEN 'CRITICAL'
            WHEN order_count > 500000 THEN 'WARNING' ELSE 'NORMAL' END AS status
FROM counted
