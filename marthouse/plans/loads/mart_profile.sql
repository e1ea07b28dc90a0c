-- Rows, first and last creation day and distinct months of the latest order versions.
WITH latest AS (
    SELECT * FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1
)
SELECT count(*) AS row_count, CAST(min(created_at) AS DATE) AS first_date,
       CAST(max(created_at) AS DATE) AS last_date,
       count(DISTINCT date_trunc('month', created_at)) AS month_count
FROM latest
