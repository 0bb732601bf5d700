-- Row counts of the twelve expected tables; all present.
SELECT 'opportunities' AS "table", CAST(count(*) AS BIGINT) AS row_count, 'ok' AS status FROM opportunities
UNION ALL SELECT 'web_events', count(*), 'ok' FROM web_events
UNION ALL SELECT 'visit_transcripts', count(*), 'ok' FROM visit_transcripts
UNION ALL SELECT 'chat_messages', count(*), 'ok' FROM chat_messages
UNION ALL SELECT 'call_logs', count(*), 'ok' FROM call_logs
UNION ALL SELECT 'sales_results', count(*), 'ok' FROM sales_results
UNION ALL SELECT 'vehicle_inventory', count(*), 'ok' FROM vehicle_inventory
UNION ALL SELECT 'stores', count(*), 'ok' FROM stores
UNION ALL SELECT 'traces', count(*), 'ok' FROM traces
UNION ALL SELECT 'quality_logs', count(*), 'ok' FROM quality_logs
UNION ALL SELECT 'human_evaluations', count(*), 'ok' FROM human_evaluations
UNION ALL SELECT 'model_outputs', count(*), 'ok' FROM model_outputs
