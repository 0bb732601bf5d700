-- Key, reference and domain violations across the feeds (identical repeated rows report once).
WITH o AS (SELECT DISTINCT * FROM opportunities),
s AS (SELECT DISTINCT * FROM sales_results),
st AS (SELECT DISTINCT * FROM stores),
opp_ids AS (SELECT DISTINCT sf_opportunity_id FROM opportunities WHERE sf_opportunity_id IS NOT NULL)
SELECT 'opportunities' AS "table", 'pk_null' AS rule, CAST(NULL AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value
FROM o WHERE sf_opportunity_id IS NULL
UNION ALL
SELECT 'opportunities', 'pk_duplicate', sf_opportunity_id, sf_opportunity_id FROM o
WHERE sf_opportunity_id IN (SELECT sf_opportunity_id FROM o WHERE sf_opportunity_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'sales_results', 'pk_null', NULL, NULL FROM s WHERE sale_id IS NULL
UNION ALL
SELECT 'sales_results', 'pk_duplicate', sale_id, sale_id FROM s
WHERE sale_id IN (SELECT sale_id FROM s WHERE sale_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'stores', 'pk_null', NULL, NULL FROM st WHERE store_id IS NULL
UNION ALL
SELECT 'stores', 'pk_duplicate', store_id, store_id FROM st
WHERE store_id IN (SELECT store_id FROM st WHERE store_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'visit_transcripts', 'fk_missing', transcript_id, sf_opportunity_id FROM (SELECT DISTINCT * FROM visit_transcripts)
WHERE sf_opportunity_id IS NOT NULL AND sf_opportunity_id NOT IN (SELECT sf_opportunity_id FROM opp_ids)
UNION ALL
SELECT 'chat_messages', 'fk_missing', message_id, sf_opportunity_id FROM (SELECT DISTINCT * FROM chat_messages)
WHERE sf_opportunity_id IS NOT NULL AND sf_opportunity_id NOT IN (SELECT sf_opportunity_id FROM opp_ids)
UNION ALL
SELECT 'call_logs', 'fk_missing', call_id, sf_opportunity_id FROM (SELECT DISTINCT * FROM call_logs)
WHERE sf_opportunity_id IS NOT NULL AND sf_opportunity_id NOT IN (SELECT sf_opportunity_id FROM opp_ids)
UNION ALL
SELECT 'sales_results', 'fk_missing', sale_id, store_name FROM s
WHERE store_name IS NOT NULL AND store_name NOT IN (SELECT store_name FROM stores WHERE store_name IS NOT NULL)
UNION ALL
SELECT 'human_evaluations', 'rating_range', trace_id, CAST(rating AS VARCHAR) FROM (SELECT DISTINCT * FROM human_evaluations)
WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5
UNION ALL
SELECT 'quality_logs', 'score_range', id,
       coalesce(CASE WHEN judge_scores.relevance NOT BETWEEN 1 AND 5 THEN CAST(judge_scores.relevance AS VARCHAR) END,
                CASE WHEN judge_scores.faithfulness NOT BETWEEN 1 AND 5 THEN CAST(judge_scores.faithfulness AS VARCHAR) END,
                CASE WHEN judge_scores.helpfulness NOT BETWEEN 1 AND 5 THEN CAST(judge_scores.helpfulness AS VARCHAR) END,
                CASE WHEN judge_scores.overall NOT BETWEEN 1 AND 5 THEN CAST(judge_scores.overall AS VARCHAR) END)
FROM quality_logs
WHERE judge_scores.relevance NOT BETWEEN 1 AND 5 OR judge_scores.faithfulness NOT BETWEEN 1 AND 5
   OR judge_scores.helpfulness NOT BETWEEN 1 AND 5 OR judge_scores.overall NOT BETWEEN 1 AND 5
