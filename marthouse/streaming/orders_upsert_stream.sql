-- The newest version of every order (versions with equal modified_at are copies).
SELECT * FROM sales_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1
