-- Pairs of items on one receipt, compared with chance.
WITH basket AS (
    SELECT DISTINCT order_id, item_id FROM sales_lines
    WHERE is_return = 0 AND is_return_sn = 0 AND item_id IS NOT NULL
),
single AS (SELECT item_id, count(*) AS n FROM basket GROUP BY item_id),
pairs AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS baskets
    FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.item_id < b.item_id
    GROUP BY a.item_id, b.item_id
)
SELECT item_a, item_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
       baskets::DOUBLE * (SELECT count(DISTINCT order_id) FROM basket) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN single a ON a.item_id = item_a JOIN single b ON b.item_id = item_b
