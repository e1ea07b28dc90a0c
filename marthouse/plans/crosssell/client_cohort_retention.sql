WITH months AS (
    SELECT DISTINCT client_id, date_trunc('month', CAST(shipped_at AS DATE))::DATE AS month
    FROM trade_docs
    WHERE is_shipment = 1 AND deleted = 0 AND (status <> 0 OR status IS NULL)
      AND shipped_at IS NOT NULL
),
cohorts AS (SELECT client_id, min(month) AS cohort FROM months GROUP BY client_id),
counts AS (
    SELECT c.cohort, CAST(datesub('month', c.cohort, m.month) AS INTEGER) AS "offset",
           count(*) AS clients
    FROM months m JOIN cohorts c USING (client_id)
    GROUP BY ALL
)
SELECT a.cohort, a."offset", a.clients, b.clients AS cohort_size,
       a.clients / b.clients AS share
FROM counts a JOIN counts b ON a.cohort = b.cohort AND b."offset" = 0
