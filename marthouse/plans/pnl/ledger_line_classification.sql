-- Main-ledger postings with their three statement levels.
WITH RECURSIVE nodes AS (
    SELECT name, parent_name FROM fin_articles WHERE chart = 'pnl'
),
walk(name, lvl, path) AS (
    SELECT name, 0, [name] FROM nodes WHERE parent_name IS NULL
    UNION ALL
    SELECT n.name, w.lvl + 1, list_append(w.path, n.name)
    FROM walk w JOIN nodes n ON n.parent_name = w.name
    WHERE w.lvl < 3
),
paths AS (
    SELECT coalesce(path[2], '') AS level1, coalesce(path[3], '') AS level2,
           coalesce(path[4], '') AS level3, name AS leaf
    FROM walk w
    WHERE lvl = 3 OR NOT EXISTS (SELECT 1 FROM nodes c WHERE c.parent_name = w.name)
),
classified AS (
    SELECT m.period_start, m.period_end, m.org, m.line,
           CASE WHEN m.line = 'deposit interest' THEN 'Financing'
                WHEN p.leaf IS NOT NULL THEN p.level1 ELSE m.line END AS level1,
           CASE WHEN m.line = 'deposit interest' THEN 'Income'
                WHEN p.leaf IS NOT NULL THEN p.level2 ELSE '' END AS level2,
           CASE WHEN p.leaf IS NOT NULL THEN p.level3 ELSE '' END AS level3,
           m.amount
    FROM pnl_ledgers m LEFT JOIN paths p ON p.leaf = m.line
    WHERE m.ledger = 'main'
)
SELECT period_start, period_end, org, line, level1, level2, level3, amount::DOUBLE AS amount FROM classified
