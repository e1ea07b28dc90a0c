-- Root-to-leaf paths of the statement tree, four levels, padded with ''.
WITH RECURSIVE nodes AS (
    SELECT name, parent_name FROM fin_articles WHERE chart = 'pnl'
),
walk(name, lvl, path) AS (
    SELECT name, 0, [name] FROM nodes WHERE parent_name IS NULL
    UNION ALL
    SELECT n.name, w.lvl + 1, list_append(w.path, n.name)
    FROM walk w JOIN nodes n ON n.parent_name = w.name
    WHERE w.lvl < 3
)
SELECT coalesce(path[1], '') AS level0, coalesce(path[2], '') AS level1,
       coalesce(path[3], '') AS level2, coalesce(path[4], '') AS level3, name AS leaf
FROM walk w
WHERE lvl = 3 OR NOT EXISTS (SELECT 1 FROM nodes c WHERE c.parent_name = w.name)
