-- Sold receipt lines with header, product, folder, root name and seller name.
WITH o AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) AS rn
        FROM sales_orders) WHERE rn = 1
), l AS (SELECT DISTINCT * FROM sales_lines)
SELECT l.order_id, l.line_no, o.created_at, o.store, o.seller_id,
       e.last_name || ' ' || e.first_name || ' ' || e.patronymic AS seller_name,
       l.item_id, i.name AS item_name, i.parent_id, r.name AS root_name,
       CAST(l.quantity AS DOUBLE) AS quantity, CAST(l.line_total AS DOUBLE) AS line_total
FROM l
JOIN o USING (order_id)
LEFT JOIN catalog_items i ON i.item_id = l.item_id
LEFT JOIN catalog_items r ON r.item_id = i.root_id
LEFT JOIN employees e ON e.employee_id = o.seller_id
WHERE l.is_return = 0 AND l.is_return_sn = 0
