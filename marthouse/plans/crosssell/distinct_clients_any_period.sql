-- Distinct clients with a valid document in every range of months.
WITH valid AS (
    SELECT DISTINCT client_id, CAST(date_trunc('month', shipped_at) AS DATE) AS month FROM trade_docs
    WHERE is_shipment = 1 AND deleted = 0 AND (status IS NULL OR status <> 0) AND shipped_at IS NOT NULL
),
months AS (SELECT DISTINCT month FROM valid)
SELECT f.month AS first_month, l.month AS last_month, count(DISTINCT v.client_id) AS clients
FROM months f JOIN months l ON f.month <= l.month
JOIN valid v ON v.month BETWEEN f.month AND l.month
GROUP BY f.month, l.month
