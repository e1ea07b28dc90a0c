-- A lossless round trip returns the order table unchanged.
SELECT * FROM sales_orders
