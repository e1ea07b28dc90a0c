-- Per month, store and seller id: order count, revenue, category revenue and shares.
WITH o AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) AS rn
        FROM sales_orders) WHERE rn = 1
), l AS (SELECT DISTINCT * FROM sales_lines WHERE is_return = 0 AND is_return_sn = 0), lf AS (
    SELECT f.item_id FROM catalog_items f JOIN catalog_items d ON f.parent_id = d.item_id
    WHERE d.parent_id IS NULL AND d.name = 'Разливные напитки'
), seg AS (
    SELECT i.item_id,
           coalesce(r.name = 'Снеки к напиткам', false) AS is_snack,
           coalesce(r.name = 'Фасованные напитки', false) AS is_packaged,
           coalesce(i.parent_id IN (SELECT item_id FROM lf), false) AS is_litre
    FROM catalog_items i LEFT JOIN catalog_items r ON r.item_id = i.root_id
), j AS (
    SELECT l.*, o.store, o.seller_id, o.created_at, o.fiscal_number, o.certificate_amount,
           coalesce(s.is_snack, false) AS is_snack, coalesce(s.is_packaged, false) AS is_packaged,
           coalesce(s.is_litre, false) AS is_litre
    FROM l JOIN o USING (order_id) LEFT JOIN seg s USING (item_id)
), g AS (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, store, seller_id,
           count(DISTINCT order_id) AS orders,
           CAST(sum(line_total) AS DOUBLE) AS revenue,
           CAST(coalesce(sum(CASE WHEN fiscal_number IS NULL THEN line_total END), 0) AS DOUBLE) AS non_fiscal,
           CAST(coalesce(sum(CASE WHEN is_snack THEN line_total END), 0) AS DOUBLE) AS snacks,
           CAST(coalesce(sum(CASE WHEN is_packaged THEN line_total END), 0) AS DOUBLE) AS packaging,
           CAST(coalesce(sum(CASE WHEN is_litre THEN quantity END), 0) AS DOUBLE) AS liters
    FROM j GROUP BY ALL
)
SELECT *, CASE WHEN revenue = 0 THEN 0 ELSE snacks * 100 / revenue END AS snacks_pct,
       CASE WHEN revenue = 0 THEN 0 ELSE packaging * 100 / revenue END AS packaging_pct
FROM g
