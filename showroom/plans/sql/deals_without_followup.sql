-- Open deals last active in 2026-03 with no later interaction on any channel.
WITH c AS (SELECT DISTINCT sf_opportunity_id, customer_id, contact_name, sales_rep_email, stage,
                  CAST(try_strptime(last_activity_date, '%Y-%m-%d') AS DATE) AS last_activity_date
           FROM opportunities),
i AS (
    SELECT sf_opportunity_id, CAST(coalesce(try_strptime(visit_date, '%Y-%m-%d'), try_strptime(visit_date, '%Y-%m-%dT%H:%M:%S')) AS DATE) AS d FROM visit_transcripts
    UNION ALL
    SELECT sf_opportunity_id, CAST(coalesce(try_strptime(call_date, '%Y-%m-%d'), try_strptime(call_date, '%Y-%m-%dT%H:%M:%S')) AS DATE) FROM call_logs
    UNION ALL
    SELECT max(sf_opportunity_id), CAST(min(try_strptime(sent_at, '%Y-%m-%dT%H:%M:%S')) AS DATE)
    FROM (SELECT DISTINCT * FROM chat_messages) GROUP BY conversation_id)
SELECT sf_opportunity_id, customer_id, contact_name, sales_rep_email, last_activity_date,
       CAST(DATE '2026-04-20' - last_activity_date AS INTEGER) AS days_since
FROM c
WHERE stage NOT IN ('won', 'lost') AND last_activity_date >= DATE '2026-03-01' AND last_activity_date < DATE '2026-04-01'
  AND NOT EXISTS (SELECT 1 FROM i WHERE i.sf_opportunity_id = c.sf_opportunity_id AND i.d > c.last_activity_date)
