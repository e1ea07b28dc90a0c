-- Each catalog row with the name of its root folder.
SELECT i.item_id, i.name, i.root_id, r.name AS root_name
FROM catalog_items i LEFT JOIN catalog_items r ON r.item_id = i.root_id
