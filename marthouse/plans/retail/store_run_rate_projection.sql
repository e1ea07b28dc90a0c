-- Month-to-date net revenue and orders per store, projected to month end as of 2025-12-15.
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
), n AS (
    SELECT j.*, CASE WHEN coalesce(certificate_amount, 0) > 0 THEN
                    CASE WHEN cnt = 0 THEN 0
                         ELSE line_total - CAST(certificate_amount / cnt AS DECIMAL(28,12)) END
                ELSE line_total END AS net
    FROM (SELECT j.*, count(item_id) OVER (PARTITION BY order_id) AS cnt FROM j
          WHERE coalesce(certificate_amount, 0) >= 0) j
), f AS (
    SELECT last_day(created_at) AS month_end, store, CAST(sum(net) AS DOUBLE) AS fact_revenue,
           count(DISTINCT order_id) AS fact_orders
    FROM n GROUP BY ALL
)
SELECT *, CASE WHEN month_end = DATE '2025-12-31' THEN fact_revenue / 14 * 31 ELSE fact_revenue END
          AS trend_revenue,
       CASE WHEN month_end = DATE '2025-12-31' THEN (fact_orders * 31) // 14 ELSE fact_orders END
          AS trend_orders
FROM f
