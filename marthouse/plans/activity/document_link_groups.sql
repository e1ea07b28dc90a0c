WITH RECURSIVE edges AS (
    SELECT doc_key AS a, k AS b FROM (SELECT doc_key, unnest(invoice_keys) AS k FROM trade_docs
                                      WHERE doc_type = 'delivery') WHERE k IS NOT NULL
),
sym AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
nodes AS (SELECT doc_key AS n FROM trade_docs UNION SELECT b FROM edges),
reach(n, r) AS (
    SELECT n, n FROM nodes
    UNION
    SELECT reach.n, sym.b FROM reach JOIN sym ON sym.a = reach.r
),
labels AS (SELECT n, min(r) AS g FROM reach GROUP BY n)
SELECT n AS doc_key, g AS group_key, count(*) OVER (PARTITION BY g) AS size FROM labels
