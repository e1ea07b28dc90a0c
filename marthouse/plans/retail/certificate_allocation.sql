-- Whole-history equal split of each order's certificate over its sold lines.
WITH o AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) AS rn
        FROM sales_orders) WHERE rn = 1
), l AS (SELECT DISTINCT * FROM sales_lines WHERE is_return = 0 AND is_return_sn = 0),
j AS (
    SELECT l.order_id, l.line_no, l.line_total, o.certificate_amount AS cert,
           count(l.item_id) OVER (PARTITION BY l.order_id) AS n
    FROM l JOIN o USING (order_id)
    WHERE o.certificate_amount >= 0
)
SELECT order_id, line_no, CAST(line_total AS DOUBLE) AS line_total,
       CAST(CASE WHEN cert > 0 THEN
                 CASE WHEN n = 0 THEN 0
                      ELSE line_total - CAST(cert / n AS DECIMAL(28,12)) END
            ELSE line_total END AS DOUBLE) AS net_total
FROM j
