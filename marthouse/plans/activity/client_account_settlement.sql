-- Debits and credits of each client that overlap when both are laid end to end, oldest first.
WITH owner AS (
    SELECT doc_key, arg_min(client_id, doc_id) AS client_id FROM trade_docs
    WHERE deleted = 0 AND doc_type IN ('invoice', 'delivery') GROUP BY doc_key
),
posted AS (
    SELECT DISTINCT o.client_id, p.payment_id, p.paid_at, p.payment_type, p.amount
    FROM payments p JOIN owner o USING (doc_key)
    WHERE p.status > 0 AND p.amount > 0 AND p.paid_at IS NOT NULL
),
debits AS (
    SELECT client_id, 'invoice' AS debit_type, doc_id AS debit_id, doc_date AS owed_at, invoice_total AS amount
    FROM trade_docs WHERE doc_type = 'invoice' AND deleted = 0 AND invoice_total > 0
    UNION ALL
    SELECT client_id, 'refund', payment_id, paid_at, amount FROM posted WHERE payment_type = 'outgoing'
),
owed AS (
    SELECT *, sum(amount) OVER (PARTITION BY client_id ORDER BY owed_at, debit_type, debit_id) AS upto FROM debits
),
paid AS (
    SELECT *, sum(amount) OVER (PARTITION BY client_id ORDER BY paid_at, payment_id) AS upto
    FROM posted WHERE payment_type IN ('incoming', 'card')
)
SELECT d.client_id, d.debit_type, d.debit_id, c.payment_id,
       least(d.upto, c.upto) - greatest(d.upto - d.amount, c.upto - c.amount) AS settled,
       date_diff('day', CAST(d.owed_at AS DATE), CAST(c.paid_at AS DATE)) AS days
FROM owed d JOIN paid c ON c.client_id = d.client_id
    AND d.upto > c.upto - c.amount AND c.upto > d.upto - d.amount
