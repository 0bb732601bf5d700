-- Thirty newest conversations holding a customer message, with a 60-character preview.
WITH m AS (SELECT DISTINCT *, try_strptime(sent_at, '%Y-%m-%dT%H:%M:%S') AS ts FROM chat_messages),
c AS (
    SELECT conversation_id, max(sf_opportunity_id) AS sf_opportunity_id, max(ts) AS last_sent_at,
           arg_min(message_text, (ts, message_id)) FILTER (WHERE sender = 'customer' AND message_text IS NOT NULL) AS first_text,
           count(*) FILTER (WHERE sender = 'customer' AND message_text IS NOT NULL) AS n
    FROM m GROUP BY conversation_id),
r AS (SELECT *, row_number() OVER (ORDER BY last_sent_at DESC, conversation_id COLLATE "C") AS position FROM c WHERE n > 0)
SELECT conversation_id, sf_opportunity_id, substring(first_text, 1, 60) AS preview, last_sent_at,
       CAST(position AS INTEGER) AS position
FROM r WHERE position <= 30
