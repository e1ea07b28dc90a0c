WITH pays AS (
    SELECT payment_id, doc_key AS pay_key, paid_at,
           CASE WHEN payment_type = 'outgoing' THEN -amount ELSE amount END AS signed
    FROM (SELECT DISTINCT * FROM payments)
    WHERE payment_type IN ('incoming', 'card', 'outgoing') AND status > 0
),
targets AS (
    SELECT doc_key AS pay_key, doc_key, employee_id FROM trade_docs
    WHERE doc_type = 'invoice' AND deleted = 0
    UNION ALL
    SELECT d.doc_key, t.doc_key, t.employee_id
    FROM (SELECT DISTINCT doc_key, unnest(invoice_keys) AS k FROM trade_docs
          WHERE doc_type = 'delivery' AND deleted = 0) d
    JOIN trade_docs t ON t.doc_key = d.k AND t.deleted = 0
),
attributed AS (
    SELECT p.payment_id, t.doc_key, t.employee_id, p.paid_at, CAST(p.signed AS DOUBLE) AS signed_amount
    FROM pays p JOIN targets t ON t.pay_key = p.pay_key
)
SELECT CAST(paid_at AS DATE) AS day, employee_id,
       coalesce(sum(signed_amount) FILTER (WHERE signed_amount > 0), 0) AS revenue,
       count(DISTINCT payment_id) FILTER (WHERE signed_amount > 0) AS count_payments,
       coalesce(-sum(signed_amount) FILTER (WHERE signed_amount < 0), 0) AS returns,
       count(DISTINCT payment_id) FILTER (WHERE signed_amount < 0) AS count_returns
FROM attributed WHERE signed_amount <> 0
GROUP BY ALL
