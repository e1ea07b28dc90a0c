-- Receipt lines present more than once, with their number of identical rows.
SELECT order_id, line_no, count(*) AS copies FROM sales_lines GROUP BY order_id, line_no, item_id, quantity, unit_name, unit_price, line_total, line_discount, is_return, is_return_sn HAVING count(*) > 1
