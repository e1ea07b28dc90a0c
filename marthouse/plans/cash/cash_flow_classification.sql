-- Inflow, outflow and net per day, org and cash category, one row per movement id.
WITH moves AS (
    SELECT * FROM cash_movements
    QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY moved_at) = 1
),
categorised AS (
    SELECT m.*,
           CASE WHEN m.article = 'Internal transfer of funds' THEN m.article
                WHEN a.root_name IS NOT NULL THEN a.root_name
                ELSE 'unknown' END AS category
    FROM moves m
    LEFT JOIN fin_articles a ON a.article_id = m.article_id AND a.chart = 'cash'
)
SELECT CAST(moved_at AS DATE) AS day, org, category,
       coalesce(sum(amount) FILTER (WHERE is_inflow), 0)::DOUBLE AS inflow,
       coalesce(sum(amount) FILTER (WHERE NOT is_inflow), 0)::DOUBLE AS outflow,
       (coalesce(sum(amount) FILTER (WHERE is_inflow), 0)
        - coalesce(sum(amount) FILTER (WHERE NOT is_inflow), 0))::DOUBLE AS net
FROM categorised
WHERE is_inflow IS NOT NULL AND amount IS NOT NULL
GROUP BY 1, 2, 3
