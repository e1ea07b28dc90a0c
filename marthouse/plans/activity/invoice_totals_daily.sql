SELECT CAST(doc_date AS DATE) AS day, employee_id, count(*) AS count_outbills,
       CAST(sum(invoice_total) AS DOUBLE) AS outbill_summ
FROM trade_docs WHERE doc_type = 'invoice'
GROUP BY ALL
