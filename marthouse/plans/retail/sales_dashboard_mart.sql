-- Monthly revenue and distinct orders for the chain, stores, item groups and items.
WITH latest AS (
    SELECT order_id, arg_max(store, modified_at) AS store,
           first(created_at ORDER BY modified_at DESC) AS created_at
    FROM sales_orders GROUP BY order_id
),
sold AS (
    SELECT o.order_id, CAST(date_trunc('month', o.created_at) AS DATE) AS month, l.line_total,
           regexp_replace(trim(lower(o.store)), ' +', ' ', 'g') AS store, r.name AS root, l.item_id
    FROM (SELECT DISTINCT * FROM sales_lines) l JOIN latest o USING (order_id)
    LEFT JOIN catalog_items i ON i.item_id = l.item_id LEFT JOIN catalog_items r ON r.item_id = i.root_id
    WHERE l.is_return = 0 AND l.is_return_sn = 0 AND o.created_at IS NOT NULL
),
members AS (
    SELECT month, order_id, line_total, 'chain' AS dimension, NULL::VARCHAR AS member FROM sold
    UNION ALL SELECT month, order_id, line_total, 'store', store FROM sold
    UNION ALL SELECT month, order_id, line_total, 'group', root FROM sold
    UNION ALL SELECT month, order_id, line_total, 'item', item_id::VARCHAR FROM sold
),
sums AS (
    SELECT month, dimension, member, count(DISTINCT order_id) AS orders, sum(line_total) AS revenue
    FROM members GROUP BY month, dimension, member
)
SELECT s.month, s.dimension, s.member, s.orders, s.revenue::DOUBLE AS revenue,
       CASE WHEN c.revenue <> 0 THEN s.revenue::DOUBLE / c.revenue::DOUBLE END AS share,
       rank() OVER (PARTITION BY s.month, s.dimension ORDER BY s.revenue DESC) AS rank,
       coalesce(m.revenue, 0)::DOUBLE AS previous_month, coalesce(y.revenue, 0)::DOUBLE AS previous_year
FROM sums s
JOIN sums c ON c.month = s.month AND c.dimension = 'chain'
LEFT JOIN sums m ON m.dimension = s.dimension AND m.member IS NOT DISTINCT FROM s.member
    AND m.month = s.month - INTERVAL 1 MONTH
LEFT JOIN sums y ON y.dimension = s.dimension AND y.member IS NOT DISTINCT FROM s.member
    AND y.month = s.month - INTERVAL 12 MONTH
