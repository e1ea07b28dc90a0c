-- Orders and revenue per store and creation day over the newest order versions.
WITH latest AS (
    SELECT * FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1
)
SELECT store, CAST(created_at AS DATE) AS day, count(*) AS orders,
       sum(order_total)::DOUBLE AS revenue
FROM latest WHERE created_at IS NOT NULL
GROUP BY 1, 2
