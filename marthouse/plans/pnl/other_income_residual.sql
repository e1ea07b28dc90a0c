-- Other income not reported elsewhere, per period key of the total.
WITH residual AS (
    SELECT t.period_start, t.period_end, t.org,
           t.total - coalesce(oi.s, 0) - coalesce(mf.s, 0) - coalesce(fi.s, 0)
               - coalesce(iv.s, 0) AS residual
    FROM (SELECT period_start, period_end, org, coalesce(sum(amount), 0) AS total
          FROM pnl_ledgers WHERE ledger = 'other_income_all' GROUP BY ALL) t
    LEFT JOIN (SELECT period_start, period_end, org, sum(amount) AS s FROM pnl_ledgers
               WHERE ledger = 'other_income' GROUP BY ALL) oi USING (period_start, period_end, org)
    LEFT JOIN (SELECT period_start, period_end, org, sum(amount) AS s FROM pnl_ledgers
               WHERE ledger = 'main' AND (line LIKE '%surplus%' OR line LIKE '%reimbursement%'
                                          OR line LIKE '%penalty%')
               GROUP BY ALL) mf USING (period_start, period_end, org)
    LEFT JOIN (SELECT period_start, period_end, org, sum(amount) AS s FROM pnl_ledgers
               WHERE ledger = 'financing' AND line IS NOT DISTINCT FROM 'deposit interest'
               GROUP BY ALL) fi USING (period_start, period_end, org)
    LEFT JOIN (SELECT period_start, period_end, org, sum(amount) AS s FROM pnl_ledgers
               WHERE ledger = 'investing' AND line IS DISTINCT FROM 'leasing expenses'
               GROUP BY ALL) iv USING (period_start, period_end, org)
)
SELECT period_start, period_end, org, residual::DOUBLE AS residual FROM residual
