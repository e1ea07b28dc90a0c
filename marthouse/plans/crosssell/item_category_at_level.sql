WITH RECURSIVE walk AS (
    SELECT item_id, 1 AS level, [name] AS path
    FROM catalog_items
    WHERE item_id = 400000 AND is_folder = 1 AND deleted = 0
    UNION ALL
    SELECT c.item_id, w.level + 1, list_append(w.path, c.name)
    FROM catalog_items c JOIN walk w ON c.parent_id = w.item_id
    WHERE c.is_folder = 1 AND c.deleted = 0 AND w.level < 4
)
SELECT i.item_id, i.item_code,
       CASE WHEN len(w.path) >= 2 THEN w.path[2] END AS category
FROM catalog_items i JOIN walk w ON i.parent_id = w.item_id
WHERE i.is_folder IS NULL AND i.deleted = 0
