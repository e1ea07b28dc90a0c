-- Values of each reference that occur nowhere in the column they refer to.
WITH refs AS (
    SELECT 'sales_lines.order_id' AS reference, order_id AS value, 'order' AS target FROM sales_lines
    UNION ALL SELECT 'sales_lines.item_id', item_id::VARCHAR, 'item' FROM sales_lines
    UNION ALL SELECT 'catalog_items.parent_id', parent_id::VARCHAR, 'item' FROM catalog_items
    UNION ALL SELECT 'catalog_items.root_id', root_id::VARCHAR, 'item' FROM catalog_items
    UNION ALL SELECT 'sales_orders.seller_id', seller_id::VARCHAR, 'employee' FROM sales_orders
    UNION ALL SELECT 'trade_docs.employee_id', employee_id::VARCHAR, 'employee' FROM trade_docs
    UNION ALL SELECT 'trade_docs.lines.item_code', line.item_code, 'code'
              FROM (SELECT unnest(lines) AS line FROM trade_docs)
    UNION ALL SELECT 'trade_docs.invoice_keys', unnest(invoice_keys), 'doc' FROM trade_docs
    UNION ALL SELECT 'payments.doc_key', doc_key, 'doc' FROM payments
    UNION ALL SELECT 'cash_movements.article_id', article_id::VARCHAR, 'article' FROM cash_movements
),
keys AS (
    SELECT 'order' AS target, order_id AS value FROM sales_orders
    UNION SELECT 'item', item_id::VARCHAR FROM catalog_items
    UNION SELECT 'employee', employee_id::VARCHAR FROM employees
    UNION SELECT 'code', item_code FROM catalog_items WHERE item_code IS NOT NULL
    UNION SELECT 'doc', doc_key FROM trade_docs
    UNION SELECT 'article', article_id::VARCHAR FROM fin_articles
),
names AS (
    SELECT unnest(['sales_lines.order_id', 'sales_lines.item_id', 'catalog_items.parent_id',
                   'catalog_items.root_id', 'sales_orders.seller_id', 'trade_docs.employee_id',
                   'trade_docs.lines.item_code', 'trade_docs.invoice_keys', 'payments.doc_key',
                   'cash_movements.article_id']) AS reference
)
SELECT n.reference, count(r.reference) AS total,
       count(r.reference) FILTER (WHERE r.value IS NULL) AS nulls,
       count(r.value) FILTER (WHERE k.value IS NULL) AS unmatched,
       count(DISTINCT r.value) FILTER (WHERE k.value IS NULL) AS unmatched_keys
FROM names n LEFT JOIN refs r USING (reference)
LEFT JOIN keys k ON k.target = r.target AND k.value = r.value
GROUP BY n.reference
