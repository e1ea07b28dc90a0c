-- Gross margin per period key with the margin of the same period a year earlier.
WITH sums AS (
    SELECT period_start, period_end, org,
           coalesce(sum(amount) FILTER (WHERE ledger = 'sales'), 0)::DOUBLE AS sales,
           coalesce(sum(amount) FILTER (WHERE ledger = 'cogs'), 0)::DOUBLE AS cogs
    FROM pnl_ledgers WHERE ledger IN ('sales', 'cogs')
    GROUP BY period_start, period_end, org
),
margins AS (SELECT *, sales - cogs AS margin FROM sums)
SELECT m.period_start, m.period_end, m.org, m.sales, m.cogs, m.margin,
       CASE WHEN m.sales <> 0 THEN 100.0 * m.margin / m.sales END AS margin_pct,
       p.margin AS prior_margin
FROM margins m
LEFT JOIN margins p
    ON p.org = m.org
    AND p.period_start = CAST(m.period_start - INTERVAL 12 MONTH AS DATE)
    AND p.period_end = CAST(m.period_end - INTERVAL 12 MONTH AS DATE)
