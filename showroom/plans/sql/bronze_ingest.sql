-- Rows written per bronze table: every raw row, repeats included.
SELECT 'bz_opportunities' AS "table", CAST(count(*) AS BIGINT) AS row_count FROM opportunities
UNION ALL SELECT 'bz_web_events', count(*) FROM web_events
UNION ALL SELECT 'bz_visit_transcripts', count(*) FROM visit_transcripts
UNION ALL SELECT 'bz_chat_messages', count(*) FROM chat_messages
UNION ALL SELECT 'bz_call_logs', count(*) FROM call_logs
