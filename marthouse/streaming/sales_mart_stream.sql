-- Net sold lines of the latest version of every order with a valid certificate amount.
WITH latest AS (
    SELECT * FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1
),
sold AS (
    SELECT DISTINCT * FROM sales_lines WHERE is_return = 0 AND is_return_sn = 0
),
joined AS (
    SELECT l.*, o.store, o.created_at, o.seller_id, o.certificate_amount AS certificate,
           count(l.item_id) OVER (PARTITION BY l.order_id) AS n
    FROM sold l JOIN latest o USING (order_id) WHERE o.certificate_amount >= 0
)
SELECT order_id, line_no, store, created_at, seller_id, item_id,
       CASE WHEN certificate > 0 AND n = 0 THEN 0
            WHEN certificate > 0 THEN line_total::DOUBLE - certificate::DOUBLE / n
            ELSE line_total::DOUBLE END AS total_price
FROM joined
