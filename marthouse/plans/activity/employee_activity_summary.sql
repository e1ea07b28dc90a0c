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
),
receipts AS (
    SELECT CAST(paid_at AS DATE) AS day, employee_id,
           0 AS count_outbills, 0.0 AS outbill_summ,
           count(DISTINCT payment_id) FILTER (WHERE signed_amount > 0) AS count_payments,
           coalesce(sum(signed_amount) FILTER (WHERE signed_amount > 0), 0) AS revenue,
           count(DISTINCT payment_id) FILTER (WHERE signed_amount < 0) AS count_returns,
           coalesce(-sum(signed_amount) FILTER (WHERE signed_amount < 0), 0) AS returns
    FROM attributed WHERE signed_amount <> 0 GROUP BY ALL
),
invoices AS (
    SELECT CAST(doc_date AS DATE) AS day, employee_id, count(*) AS count_outbills,
           CAST(sum(invoice_total) AS DOUBLE) AS outbill_summ,
           0 AS count_payments, 0.0 AS revenue, 0 AS count_returns, 0.0 AS returns
    FROM trade_docs WHERE doc_type = 'invoice' GROUP BY ALL
),
finance AS (
    SELECT day, employee_id, sum(count_outbills) AS count_outbills, sum(outbill_summ) AS outbill_summ,
           sum(count_payments) AS count_payments, sum(revenue) AS revenue,
           sum(count_returns) AS count_returns, sum(returns) AS returns
    FROM (SELECT * FROM invoices UNION ALL SELECT * FROM receipts) GROUP BY ALL
),
names AS (
    SELECT DISTINCT coalesce(last_name, '') || ' ' || coalesce(first_name, '') || ' '
                    || coalesce(patronymic, '') AS author_name
    FROM employees
),
staff AS (
    SELECT * FROM chat_messages
    WHERE message_type <> 'client' AND (service_type IS NULL OR service_type = 'audio_message')
      AND author_name IN (SELECT author_name FROM names)
)
SELECT f.day,
       CASE WHEN e.employee_id IS NULL THEN 'unknown'
            ELSE coalesce(e.last_name, '') || ' ' || coalesce(e.first_name, '') || ' '
                 || coalesce(e.patronymic, '') END AS employee_name,
       0 AS count_chats, 0 AS count_messages, f.count_outbills, coalesce(f.outbill_summ, 0) AS outbill_summ,
       f.count_payments, f.revenue, f.count_returns, f.returns
FROM finance f LEFT JOIN employees e ON e.employee_id = f.employee_id
UNION ALL
SELECT CAST(sent_at AS DATE), author_name, 0, count(DISTINCT message_id), 0, 0, 0, 0, 0, 0
FROM staff GROUP BY ALL
UNION ALL
SELECT date_trunc('month', CAST(sent_at AS DATE))::DATE, author_name, count(DISTINCT chat_id), 0, 0, 0, 0, 0, 0, 0
FROM staff GROUP BY ALL
