-- Orders with lines but no header row: their line count and total.
SELECT order_id, count(*) AS lines, CAST(sum(line_total) AS DOUBLE) AS total
FROM sales_lines WHERE order_id NOT IN (SELECT order_id FROM sales_orders WHERE order_id IS NOT NULL)
GROUP BY order_id
