-- Visits, chat conversations and calls as one interaction history.
WITH opp AS (SELECT sf_opportunity_id, max(customer_id) AS customer_id FROM opportunities
             WHERE sf_opportunity_id IS NOT NULL GROUP BY 1),
msgs AS (SELECT DISTINCT * FROM chat_messages),
chats AS (
    SELECT conversation_id AS interaction_id, max(sf_opportunity_id) AS sf_opportunity_id,
           CAST(min(try_strptime(sent_at, '%Y-%m-%dT%H:%M:%S')) AS DATE) AS interaction_date,
           coalesce(string_agg(sender || ': ' || message_text, chr(10)
               ORDER BY try_strptime(sent_at, '%Y-%m-%dT%H:%M:%S') NULLS FIRST, message_id COLLATE "C"), '') AS content
    FROM msgs GROUP BY conversation_id),
u AS (
    SELECT transcript_id AS interaction_id, sf_opportunity_id, 'visit' AS interaction_type,
           CAST(coalesce(try_strptime(visit_date, '%Y-%m-%d'), try_strptime(visit_date, '%Y-%m-%dT%H:%M:%S')) AS DATE) AS interaction_date,
           store_name, sales_rep_name, transcript_text AS content, CAST(duration_minutes AS INTEGER) AS duration_minutes
    FROM visit_transcripts
    UNION ALL
    SELECT interaction_id, sf_opportunity_id, 'chat', interaction_date, NULL, NULL, content, NULL FROM chats
    UNION ALL
    SELECT call_id, sf_opportunity_id, 'call',
           CAST(coalesce(try_strptime(call_date, '%Y-%m-%d'), try_strptime(call_date, '%Y-%m-%dT%H:%M:%S')) AS DATE),
           NULL, NULL, transcript_text,
           CAST(trunc(round(CAST(duration_seconds AS DECIMAL(20,0)) / 60, 1)) AS INTEGER)
    FROM call_logs)
SELECT u.interaction_id, u.sf_opportunity_id, o.customer_id, u.interaction_type, u.interaction_date, u.store_name,
       u.sales_rep_name, u.content, u.duration_minutes
FROM u LEFT JOIN opp o ON u.sf_opportunity_id = o.sf_opportunity_id
