WITH talk AS (
    SELECT DISTINCT ON (message_id) * FROM chat_messages
    WHERE message_type IN ('client', 'operator')
),
marked AS (
    SELECT *,
           lag(message_type) OVER w AS prev,
           (SELECT min(o.sent_at) FROM talk o
            WHERE o.chat_id = t.chat_id AND o.message_type = 'operator'
              AND (o.sent_at > t.sent_at OR (o.sent_at = t.sent_at AND o.message_id > t.message_id))) AS reply
    FROM talk t
    WINDOW w AS (PARTITION BY chat_id ORDER BY sent_at, message_id)
),
waits AS (
    SELECT chat_id, date_trunc('month', CAST(sent_at AS DATE))::DATE AS month,
           (epoch_us(reply) - epoch_us(sent_at)) / 1e6 AS seconds
    FROM marked
    WHERE message_type = 'client' AND (prev IS NULL OR prev <> 'client') AND reply IS NOT NULL
)
SELECT chat_id, month, count(*) AS waits, quantile_cont(seconds, 0.5) AS median_seconds,
       max(seconds) AS max_seconds
FROM waits GROUP BY ALL
