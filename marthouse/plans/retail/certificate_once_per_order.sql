-- Certificates per month and seller, each order counted once.
WITH o AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) AS rn
        FROM sales_orders) WHERE rn = 1
), l AS (SELECT DISTINCT * FROM sales_lines WHERE is_return = 0 AND is_return_sn = 0), ord AS (
    SELECT DISTINCT o.order_id, o.created_at, o.seller_id, o.certificate_amount
    FROM o WHERE o.order_id IN (SELECT order_id FROM l)
)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, seller_id,
       CAST(coalesce(sum(certificate_amount), 0) AS DOUBLE) AS certificates,
       count(*) AS orders
FROM ord GROUP BY ALL
