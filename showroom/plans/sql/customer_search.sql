-- First page (20 rows) of all customers with the total count.
WITH c AS (SELECT DISTINCT * FROM opportunities)
SELECT sf_opportunity_id, contact_name AS name, occupation, family_detail AS family_structure, stage,
       CAST((SELECT count(*) FROM c) AS BIGINT) AS filtered_total
FROM c ORDER BY sf_opportunity_id COLLATE "C" LIMIT 20
