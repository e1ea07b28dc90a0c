SELECT 'repeated_id' AS kind, CAST(payment_id AS VARCHAR) AS key_text, count(*) AS copies
FROM payments GROUP BY payment_id HAVING count(*) > 1
UNION ALL
SELECT 'suspect', doc_key || '|' || strftime(CAST(paid_at AS DATE), '%Y-%m-%d') || '|'
                  || CAST(CAST(amount AS DECIMAL(38, 2)) AS VARCHAR),
       count(DISTINCT payment_id)
FROM payments WHERE paid_at IS NOT NULL AND amount IS NOT NULL
GROUP BY doc_key, CAST(paid_at AS DATE), amount HAVING count(DISTINCT payment_id) >= 2
