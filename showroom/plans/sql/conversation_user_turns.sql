-- Customer messages, all messages and first/last send time per conversation.
SELECT conversation_id, CAST(count(*) FILTER (WHERE sender = 'customer') AS BIGINT) AS customer_turns,
       CAST(count(*) AS BIGINT) AS messages,
       min(try_strptime(sent_at, '%Y-%m-%dT%H:%M:%S')) AS first_sent_at,
       max(try_strptime(sent_at, '%Y-%m-%dT%H:%M:%S')) AS last_sent_at
FROM (SELECT DISTINCT * FROM chat_messages) GROUP BY conversation_id
