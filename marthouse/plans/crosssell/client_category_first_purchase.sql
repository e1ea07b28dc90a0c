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
)
SELECT l.client_id, c.category, min(l.day) AS first_date
FROM lines l JOIN cats c ON c.item_code = l.item_code
GROUP BY l.client_id, c.category
