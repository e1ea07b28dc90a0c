WITH days AS (
    SELECT DISTINCT client_id, CAST(shipped_at AS DATE) AS day
    FROM trade_docs
    WHERE is_shipment = 1 AND deleted = 0 AND (status <> 0 OR status IS NULL)
      AND shipped_at IS NOT NULL
),
gaps AS (
    SELECT client_id, day - lag(day) OVER (PARTITION BY client_id ORDER BY day) AS gap FROM days
)
SELECT client_id, count(*) AS purchases, avg(gap) AS mean_gap, max(gap) AS max_gap
FROM gaps GROUP BY client_id HAVING count(*) >= 2
