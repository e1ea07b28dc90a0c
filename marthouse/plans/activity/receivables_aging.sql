WITH invoices AS (
    SELECT * FROM trade_docs
    WHERE doc_type = 'invoice' AND deleted = 0 AND CAST(doc_date AS DATE) <= DATE '2025-12-31'
),
keys AS (
    SELECT doc_key, doc_key AS pay_key FROM invoices
    UNION
    SELECT d.k, d.doc_key FROM (SELECT doc_key, unnest(invoice_keys) AS k FROM trade_docs
                                WHERE doc_type = 'delivery') d
    JOIN invoices i ON i.doc_key = d.k
),
pays AS (
    SELECT payment_id, doc_key AS pay_key,
           CASE WHEN payment_type = 'outgoing' THEN -amount ELSE amount END AS signed
    FROM (SELECT DISTINCT * FROM payments)
    WHERE payment_type IN ('incoming', 'card', 'outgoing') AND status > 0
      AND CAST(paid_at AS DATE) <= DATE '2025-12-31'
),
sums AS (
    SELECT k.doc_key, sum(p.signed) AS paid FROM keys k JOIN pays p ON p.pay_key = k.pay_key
    GROUP BY k.doc_key
),
unpaid AS (
    SELECT i.doc_key, i.client_id, i.doc_date, CAST(i.invoice_total AS DOUBLE) AS invoice_total,
           CAST(coalesce(s.paid, 0) AS DOUBLE) AS paid,
           CAST(coalesce(i.invoice_total, 0) - coalesce(s.paid, 0) AS DOUBLE) AS outstanding
    FROM invoices i LEFT JOIN sums s USING (doc_key)
    WHERE coalesce(i.invoice_total, 0) - coalesce(s.paid, 0) > 0
)
SELECT client_id,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
            WHEN age <= 90 THEN '61-90' ELSE '90+' END AS bucket,
       count(*) AS invoices, sum(outstanding) AS outstanding
FROM (SELECT *, DATE '2025-12-31' - CAST(doc_date AS DATE) AS age FROM unpaid)
GROUP BY ALL
