WITH lines AS (
    SELECT d.client_id, CAST(d.shipped_at AS DATE) AS day, l.item_code
    FROM trade_docs d, UNNEST(d.lines) AS t(l)
    WHERE d.is_shipment = 1 AND d.deleted = 0 AND (d.status <> 0 OR d.status IS NULL)
      AND d.shipped_at IS NOT NULL
),
anchors AS (
    SELECT client_id, day, item_code FROM lines
    WHERE item_code IN ('TARIFF_START', 'TARIFF_BUSINESS', 'TARIFF_EXPERT')
),
firsts AS (SELECT client_id, min(day) AS anchor_date FROM anchors GROUP BY client_id),
picked AS (
    SELECT f.client_id, f.anchor_date, min(a.item_code) AS anchor_code
    FROM firsts f JOIN anchors a ON a.client_id = f.client_id AND a.day = f.anchor_date
    GROUP BY f.client_id, f.anchor_date
)
SELECT date_trunc('month', anchor_date)::DATE AS month, anchor_code, count(*) AS clients
FROM picked GROUP BY ALL
