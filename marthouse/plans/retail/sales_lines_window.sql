-- Sold lines of orders created in the 30 days before 2025-12-15, net of certificates, conformed.
WITH o AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) AS rn
        FROM sales_orders) WHERE rn = 1
), l AS (SELECT DISTINCT * FROM sales_lines WHERE is_return = 0 AND is_return_sn = 0),
j AS (
    SELECT l.*, o.order_type, o.store, o.created_at, o.seller_id, o.certificate_amount AS cert,
           count(l.item_id) OVER (PARTITION BY l.order_id) AS n
    FROM l JOIN o USING (order_id)
    WHERE o.certificate_amount >= 0 AND o.created_at >= TIMESTAMP '2025-11-15 00:00:00'
), n AS (
    SELECT j.*, CASE WHEN cert > 0 THEN
                    CASE WHEN n = 0 THEN 0 ELSE line_total - CAST(cert / n AS DECIMAL(28,12)) END
                ELSE line_total END AS net
    FROM j
)
SELECT n.order_id, n.line_no, coalesce(n.order_type, '') AS order_type, coalesce(n.store, '') AS store,
       n.created_at, coalesce(n.seller_id, 0) AS seller_id,
       coalesce(e.last_name || ' ' || e.first_name || ' ' || e.patronymic, '') AS seller_name,
       coalesce(n.item_id, 0) AS item_id, coalesce(i.name, '') AS item_name,
       coalesce(i.parent_id, 0) AS folder_id,
       CAST(coalesce(round_even(n.quantity, 4), 0) AS DOUBLE) AS quantity,
       coalesce(n.unit_name, '') AS unit_name,
       CAST(coalesce(round_even(n.unit_price, 2), 0) AS DOUBLE) AS unit_price,
       CAST(coalesce(round_even(n.net, 2), 0) AS DOUBLE) AS total_price,
       CAST(coalesce(round_even(n.line_discount, 2), 0) AS DOUBLE) AS total_discount,
       coalesce(r.name, '') AS item_group
FROM n
LEFT JOIN catalog_items i ON i.item_id = n.item_id
LEFT JOIN catalog_items r ON r.item_id = i.root_id
LEFT JOIN employees e ON e.employee_id = n.seller_id
