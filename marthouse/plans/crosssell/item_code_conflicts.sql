SELECT item_code, count(*) AS rows, count(*) FILTER (WHERE deleted = 0) AS live_rows,
       list_sort(list(item_id)) AS item_ids
FROM catalog_items
WHERE item_code IS NOT NULL
GROUP BY item_code
HAVING count(*) >= 2
