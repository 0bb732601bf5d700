-- Each customer's latest interaction (dated first, then the largest id).
WITH opp AS (SELECT sf_opportunity_id, max(customer_id) AS customer_id FROM opportunities
             WHERE sf_opportunity_id IS NOT NULL GROUP BY 1),
msgs AS (SELECT DISTINCT * FROM chat_messages),
u AS (
    SELECT transcript_id AS interaction_id, sf_opportunity_id, 'visit' AS interaction_type,
           CAST(coalesce(try_strptime(visit_date, '%Y-%m-%d'), try_strptime(visit_date, '%Y-%m-%dT%H:%M:%S')) AS DATE) AS interaction_date,
           transcript_text AS content
    FROM visit_transcripts
    UNION ALL
    SELECT conversation_id, max(sf_opportunity_id), 'chat', CAST(min(try_strptime(sent_at, '%Y-%m-%dT%H:%M:%S')) AS DATE),
           coalesce(string_agg(sender || ': ' || message_text, chr(10)
               ORDER BY try_strptime(sent_at, '%Y-%m-%dT%H:%M:%S') NULLS FIRST, message_id COLLATE "C"), '')
    FROM msgs GROUP BY conversation_id
    UNION ALL
    SELECT call_id, sf_opportunity_id, 'call',
           CAST(coalesce(try_strptime(call_date, '%Y-%m-%d'), try_strptime(call_date, '%Y-%m-%dT%H:%M:%S')) AS DATE), transcript_text
    FROM call_logs),
j AS (SELECT o.customer_id, u.* EXCLUDE (sf_opportunity_id) FROM u JOIN opp o ON u.sf_opportunity_id = o.sf_opportunity_id
      WHERE o.customer_id IS NOT NULL)
SELECT customer_id, interaction_id, interaction_type, interaction_date, content FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY interaction_date IS NOT NULL DESC,
                                 interaction_date DESC, interaction_id COLLATE "C" DESC) AS i FROM j) WHERE i = 1
