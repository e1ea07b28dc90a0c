WITH RECURSIVE walk AS (
    SELECT item_id, CAST(NULL AS BIGINT) AS parent_id, 1 AS level, [name] AS path
    FROM catalog_items
    WHERE item_id = 400000 AND is_folder = 1 AND deleted = 0
    UNION ALL
    SELECT c.item_id, w.item_id, w.level + 1, list_append(w.path, c.name)
    FROM catalog_items c JOIN walk w ON c.parent_id = w.item_id
    WHERE c.is_folder = 1 AND c.deleted = 0 AND w.level < 4
)
SELECT item_id, parent_id, CAST(level AS INTEGER) AS level, path FROM walk
