-- Share of each item's lines that were returned.
WITH l AS (SELECT DISTINCT * FROM sales_lines WHERE item_id IS NOT NULL)
SELECT l.item_id, c.name, count(*) AS lines,
       count(*) FILTER (WHERE l.is_return = 1 OR l.is_return_sn = 1) AS returned,
       (count(*) FILTER (WHERE l.is_return = 1 OR l.is_return_sn = 1)) / count(*) AS rate
FROM l LEFT JOIN catalog_items c ON c.item_id = l.item_id
GROUP BY l.item_id, c.name
