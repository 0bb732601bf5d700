-- One wide row per opportunity: profile, ordered interactions, web summary, first preference.
WITH opp AS (SELECT sf_opportunity_id, max(customer_id) AS customer_id FROM opportunities
        WHERE sf_opportunity_id IS NOT NULL GROUP BY 1),
msgs AS (SELECT DISTINCT * FROM chat_messages),
inter AS (
    SELECT u.*, o.customer_id FROM (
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
        FROM call_logs) u LEFT JOIN opp o ON u.sf_opportunity_id = o.sf_opportunity_id),
c AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY sf_opportunity_id
               ORDER BY try_strptime(last_activity_date, '%Y-%m-%d') DESC NULLS LAST, contact_name COLLATE "C" DESC NULLS LAST) AS i
        FROM (SELECT DISTINCT * FROM opportunities)) WHERE i = 1),
lists AS (
    SELECT sf_opportunity_id,
           list({'interaction_id': interaction_id, 'interaction_type': interaction_type, 'interaction_date': interaction_date}
                ORDER BY interaction_date ASC NULLS LAST, interaction_id COLLATE "C") AS interactions
    FROM inter WHERE content IS NOT NULL AND content <> '' GROUP BY sf_opportunity_id),
web AS (
    SELECT sf_opportunity_id, count(*) AS total_events, count(DISTINCT session_id) AS session_count,
           max(try_strptime(event_timestamp, '%Y-%m-%dT%H:%M:%S')) AS last_event_at
    FROM (SELECT DISTINCT * FROM web_events) WHERE sf_opportunity_id IS NOT NULL GROUP BY 1)
SELECT c.sf_opportunity_id, c.customer_id, c.contact_name AS name, c.family_detail AS family_structure, c.budget_max, c.stage,
       CASE WHEN c.preferences IS NULL OR c.preferences = '' THEN '-' ELSE split_part(c.preferences, '、', 1) END AS first_preference,
       coalesce(l.interactions, []) AS interactions,
       CAST(w.total_events AS BIGINT) AS total_events, CAST(w.session_count AS BIGINT) AS session_count, w.last_event_at
FROM c LEFT JOIN lists l ON l.sf_opportunity_id = c.sf_opportunity_id LEFT JOIN web w ON w.sf_opportunity_id = c.sf_opportunity_id
