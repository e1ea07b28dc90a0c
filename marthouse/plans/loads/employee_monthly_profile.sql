-- Per month of the employee plan-versus-actual mart (rows from 2025-10-01): distinct
-- sellers and stores, total sales and litres, and the unweighted mean snack share.
SELECT month, count(DISTINCT seller_name) AS sellers, count(DISTINCT store) AS stores,
       sum(total_revenue_fact) AS total_sales, sum(liters_fact) AS total_liters,
       avg(snacks_percent_fact) AS avg_snacks_percent
FROM (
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
    FROM l JOIN o USING (order_id) LEFT JOIN seg s USING (item_id) WHERE o.created_at >= TIMESTAMP '2025-10-01 00:00:00'
), named AS (
    SELECT j.*, e.last_name || ' ' || e.first_name || ' ' || e.patronymic AS strict_name
    FROM j LEFT JOIN employees e ON e.employee_id = j.seller_id
), cert AS (
    SELECT month, store, strict_name, sum(certificate_amount) AS cert FROM (
        SELECT DISTINCT CAST(date_trunc('month', created_at) AS DATE) AS month, store, strict_name,
               order_id, certificate_amount FROM named) GROUP BY ALL
), a AS (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, store, strict_name,
           count(DISTINCT order_id) AS count_sales,
           sum(line_total) AS total,
           coalesce(sum(CASE WHEN fiscal_number IS NULL THEN line_total END), 0) AS non_fiscal,
           coalesce(sum(CASE WHEN is_snack THEN line_total END), 0) AS snack,
           coalesce(sum(CASE WHEN is_packaged THEN line_total END), 0) AS packaging,
           coalesce(sum(CASE WHEN is_litre THEN quantity END), 0) AS liters
    FROM named GROUP BY ALL
), b AS (
    SELECT a.month, a.store, a.strict_name, a.count_sales, a.total,
           CASE WHEN a.strict_name IS NULL THEN 0 ELSE a.non_fiscal END AS non_fiscal,
           CASE WHEN a.strict_name IS NULL THEN 0 ELSE a.snack END AS snack,
           CASE WHEN a.strict_name IS NULL THEN 0 ELSE a.packaging END AS packaging,
           CASE WHEN a.strict_name IS NULL THEN 0 ELSE a.liters END AS liters,
           CASE WHEN a.strict_name IS NULL THEN 0 ELSE coalesce(c.cert, 0) END AS cert
    FROM a LEFT JOIN cert c ON c.month = a.month AND c.store = a.store AND c.strict_name = a.strict_name
), p AS (
    SELECT CAST(date_trunc('month', plan_date) AS DATE) AS month, store,
           split_part(employee, ' ', 1) AS surname, liters, snacks_pct, packaging_pct
    FROM sales_plans WHERE plan_level = 'employee'
)
SELECT b.month, coalesce(b.strict_name, '') AS seller_name, b.store, b.count_sales,
       CAST(b.liters AS DOUBLE) AS liters_fact,
       CAST(coalesce(p.liters, 0) AS DOUBLE) AS liters_plan,
       CAST(coalesce(p.snacks_pct, 0) AS DOUBLE) AS snacks_percent_plan,
       CAST(coalesce(p.packaging_pct, 0) AS DOUBLE) AS packaging_percent_plan,
       CAST(round_even(b.total, 2) AS DOUBLE) AS total_revenue_fact,
       CAST(round_even(b.non_fiscal, 2) AS DOUBLE) AS non_fiscal_revenue,
       CAST(round_even(b.snack, 2) AS DOUBLE) AS snack_revenue_fact,
       CASE WHEN b.total = 0 THEN 0
            ELSE round_even(CAST(b.snack AS DOUBLE) * 100 / CAST(b.total AS DOUBLE) * 100, 0) / 100 END
           AS snacks_percent_fact,
       CAST(round_even(b.packaging, 2) AS DOUBLE) AS packaging_revenue_fact,
       CASE WHEN b.total = 0 THEN 0
            ELSE round_even(CAST(b.packaging AS DOUBLE) * 100 / CAST(b.total AS DOUBLE) * 100, 0) / 100 END
           AS packaging_percent_fact,
       CAST(b.cert AS DOUBLE) AS pay_certificate
FROM b LEFT JOIN p ON b.strict_name IS NOT NULL AND p.month = b.month AND p.store = b.store
    AND p.surname = split_part(b.strict_name, ' ', 1)
) mart
WHERE month >= DATE '2025-10-01'
GROUP BY month
