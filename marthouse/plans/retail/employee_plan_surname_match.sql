-- Monthly seller revenue matched to employee plans by month, store and surname.
WITH o AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) AS rn
        FROM sales_orders) WHERE rn = 1
), l AS (SELECT DISTINCT * FROM sales_lines WHERE is_return = 0 AND is_return_sn = 0), a AS (
    SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, o.store,
           e.last_name || ' ' || e.first_name || ' ' || e.patronymic AS seller_name,
           CAST(sum(l.line_total) AS DOUBLE) AS revenue
    FROM l JOIN o USING (order_id) LEFT JOIN employees e ON e.employee_id = o.seller_id
    GROUP BY ALL
), p AS (
    SELECT CAST(date_trunc('month', plan_date) AS DATE) AS month, store, employee, liters
    FROM sales_plans WHERE plan_level = 'employee'
)
SELECT a.month, a.store, a.seller_name, a.revenue, p.employee AS plan_employee,
       CAST(p.liters AS DOUBLE) AS liters_plan
FROM a LEFT JOIN p ON p.month = a.month AND p.store = a.store
    AND split_part(p.employee, ' ', 1) = split_part(a.seller_name, ' ', 1)
