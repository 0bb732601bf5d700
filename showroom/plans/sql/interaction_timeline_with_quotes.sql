-- Each customer's interactions in date order with the latest insight's key quotes.
WITH cand AS (
    SELECT output_id, customer_id, kind, generated_at,
           CASE WHEN raw_text IS NULL THEN NULL
                WHEN regexp_matches(raw_text, '```[A-Za-z0-9_+-]*[ \t]*\r?\n') THEN
                     CASE WHEN regexp_matches(raw_text, '(?s)```[A-Za-z0-9_+-]*[ \t]*\r?\n(.*?)```')
                          THEN regexp_extract(raw_text, '(?s)```[A-Za-z0-9_+-]*[ \t]*\r?\n(.*?)```', 1) END
                WHEN regexp_matches(raw_text, '(?s)\{.*\}') THEN regexp_extract(raw_text, '(?s)(\{.*\})', 1)
           END AS c
    FROM model_outputs),
parsed AS (
    SELECT * FROM (SELECT *, regexp_replace(c, '^\s+|\s+$', '', 'g') AS payload FROM cand)
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload::JSON) = 'OBJECT' ELSE false END),
opp AS (SELECT sf_opportunity_id, max(customer_id) AS customer_id FROM opportunities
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
li AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY generated_at DESC, output_id COLLATE "C" DESC) AS i
                      FROM parsed WHERE kind = 'insight') WHERE i = 1),
q AS (SELECT customer_id, CASE WHEN json_type(payload, '$.key_quotes') = 'ARRAY' THEN json_extract_string(payload, '$.key_quotes' || '[*]') WHEN json_type(payload, '$.key_quotes') IS NULL OR json_type(payload, '$.key_quotes') = 'NULL' OR coalesce(json_extract_string(payload, '$.key_quotes'), '') = '' THEN CAST([] AS VARCHAR[]) ELSE [json_extract_string(payload, '$.key_quotes')] END AS key_quotes FROM li)
SELECT i.customer_id,
       CAST(row_number() OVER (PARTITION BY i.customer_id ORDER BY i.interaction_date ASC NULLS LAST, i.interaction_id COLLATE "C") AS INTEGER) AS seq,
       i.interaction_id, i.interaction_type, i.interaction_date, coalesce(q.key_quotes, CAST([] AS VARCHAR[])) AS key_quotes
FROM inter i LEFT JOIN q ON q.customer_id = i.customer_id
WHERE i.customer_id IS NOT NULL
