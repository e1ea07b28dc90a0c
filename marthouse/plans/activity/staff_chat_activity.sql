WITH names AS (
    SELECT DISTINCT coalesce(last_name, '') || ' ' || coalesce(first_name, '') || ' '
                    || coalesce(patronymic, '') AS author_name
    FROM employees
),
staff AS (
    SELECT * FROM chat_messages
    WHERE message_type <> 'client' AND (service_type IS NULL OR service_type = 'audio_message')
      AND author_name IN (SELECT author_name FROM names)
)
SELECT 'messages' AS kind, CAST(sent_at AS DATE) AS day, author_name,
       count(DISTINCT message_id) AS count
FROM staff GROUP BY ALL
UNION ALL
SELECT 'chats', date_trunc('month', CAST(sent_at AS DATE))::DATE, author_name, count(DISTINCT chat_id)
FROM staff GROUP BY ALL
