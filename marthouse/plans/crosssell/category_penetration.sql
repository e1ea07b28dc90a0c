WITH RECURSIVE walk AS (
    SELECT item_id, 1 AS level, [name] AS path
    FROM catalog_items
    WHERE item_id = 400000 AND is_folder = 1 AND deleted = 0
    UNION ALL
    SELECT c.item_id, w.level + 1, list_append(w.path, c.name)
    FROM catalog_items c JOIN walk w ON c.parent_id = w.item_id
    WHERE c.is_folder = 1 AND c.deleted = 0 AND w.level < 4
),
cats AS (
    SELECT i.item_code, CASE WHEN len(w.path) >= 2 THEN w.path[2] END AS category
    FROM catalog_items i JOIN walk w ON i.parent_id = w.item_id
    WHERE i.is_folder IS NULL AND i.deleted = 0
),
lines AS (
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
),
sales AS (
    SELECT l.client_id, c.category, min(l.day) AS first_sale_date
    FROM lines l JOIN cats c ON c.item_code = l.item_code
    WHERE l.item_code NOT IN ('TARIFF_START', 'TARIFF_BUSINESS', 'TARIFF_EXPERT')
    GROUP BY l.client_id, c.category
),
rows AS (
    SELECT s.client_id, p.anchor_date,
           CASE p.anchor_code WHEN 'TARIFF_START' THEN 'start'
                              WHEN 'TARIFF_BUSINESS' THEN 'business'
                              WHEN 'TARIFF_EXPERT' THEN 'expert' END AS anchor_label,
           s.category, s.first_sale_date
    FROM sales s JOIN picked p ON p.client_id = s.client_id
),
final AS (
    SELECT *,
           CASE WHEN anchor_date > first_sale_date THEN 'before'
                WHEN anchor_date < first_sale_date THEN 'after'
                ELSE 'same_date' END AS before_after
    FROM rows
)
SELECT category, before_after, count(DISTINCT client_id) AS clients,
       count(DISTINCT client_id) / (SELECT count(DISTINCT client_id) FROM final
                                    WHERE anchor_date IS NOT NULL) AS share
FROM final GROUP BY ALL
