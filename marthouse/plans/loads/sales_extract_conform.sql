-- Every line joined to the latest version of its order, conformed, with a reject reason.
WITH latest AS (
    SELECT * FROM sales_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1
)
SELECT l.order_id, coalesce(l.line_no, 0) AS line_no, o.created_at,
       coalesce(o.store, '') AS store, coalesce(o.seller_id, 0) AS seller_id,
       coalesce(l.item_id, 0) AS item_id, round_even(coalesce(l.quantity, 0), 4)::DOUBLE AS quantity,
       coalesce(l.unit_name, '') AS unit_name,
       round_even(coalesce(l.line_total, 0), 2)::DOUBLE AS line_total,
       round_even(coalesce(o.certificate_amount, 0), 2)::DOUBLE AS certificate_amount,
       CASE WHEN o.order_id IS NULL THEN 'missing_order'
            WHEN o.created_at IS NULL THEN 'missing_created_at' END AS reject_reason
FROM sales_lines l LEFT JOIN latest o ON o.order_id = l.order_id
