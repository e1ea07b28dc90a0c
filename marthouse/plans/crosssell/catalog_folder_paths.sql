WITH RECURSIVE climb AS (
    SELECT item_id AS start_id, parent_id AS next_id, [item_id] AS up, false AS stopped, false AS cycle
    FROM catalog_items
    UNION ALL
    SELECT c.start_id, p.parent_id, list_append(c.up, c.next_id), false, false
    FROM climb c JOIN catalog_items p ON p.item_id = c.next_id
    WHERE NOT c.stopped AND NOT list_contains(c.up, c.next_id)
),
ends AS (
    SELECT c.start_id, c.up,
           c.next_id IS NOT NULL AND list_contains(c.up, c.next_id) AS cycle
    FROM climb c
    WHERE c.next_id IS NULL
       OR list_contains(c.up, c.next_id)
       OR NOT EXISTS (SELECT 1 FROM catalog_items p WHERE p.item_id = c.next_id)
)
SELECT start_id AS item_id, CAST(len(up) AS INTEGER) AS depth, up[len(up)] AS top_id,
       list_reverse(up) AS path_ids, cycle
FROM ends
