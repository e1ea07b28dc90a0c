-- Consecutive snapshot pairs of an account whose balance change differs from
-- the net movements in (previous snapshot, current snapshot].
WITH snaps AS (SELECT DISTINCT org, account, snapshot_at, balance FROM cash_balances),
pairs AS (
    SELECT org, account, snapshot_at, balance,
           lag(snapshot_at) OVER w AS prev_at, lag(balance) OVER w AS prev_balance
    FROM snaps
    WINDOW w AS (PARTITION BY org, account ORDER BY snapshot_at, balance)
),
moves AS (
    SELECT * FROM cash_movements
    QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY moved_at) = 1
),
checked AS (
    SELECT p.org, p.account, p.prev_at, p.snapshot_at, p.balance - p.prev_balance AS change,
           coalesce((SELECT sum(CASE WHEN m.is_inflow THEN m.amount ELSE -m.amount END)
                     FROM moves m
                     WHERE m.org = p.org AND m.account = p.account AND m.is_inflow IS NOT NULL
                       AND m.moved_at > p.prev_at AND m.moved_at <= p.snapshot_at), 0) AS expected
    FROM pairs p
    WHERE p.prev_at IS NOT NULL
)
SELECT org, account, prev_at AS gap_start, snapshot_at AS gap_end,
       expected::DOUBLE AS expected, (change - expected)::DOUBLE AS diff
FROM checked
WHERE change - expected <> 0
