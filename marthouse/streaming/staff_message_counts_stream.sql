-- Distinct messages and chats per day of sending and message type.
SELECT CAST(sent_at AS DATE) AS day, message_type,
       count(DISTINCT message_id) AS messages, count(DISTINCT chat_id) AS chats
FROM chat_messages
GROUP BY 1, 2
