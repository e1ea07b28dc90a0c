-- Posted payments once per id, counted and totalled per day and type.
WITH posted AS (
    SELECT * FROM payments WHERE status > 0 AND paid_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY paid_at) = 1
)
SELECT CAST(paid_at AS DATE) AS day, payment_type, count(*) AS payments,
       sum(amount)::DOUBLE AS amount
FROM posted
GROUP BY 1, 2
