-- Customer-facing view of each customer's latest parseable insight.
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
li AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY generated_at DESC, output_id COLLATE "C" DESC) AS i
                      FROM parsed WHERE kind = 'insight') WHERE i = 1),
v AS (
    SELECT customer_id, CASE WHEN json_type(payload, '$.deep_needs') = 'ARRAY' THEN json_extract_string(payload, '$.deep_needs' || '[*]') WHEN json_type(payload, '$.deep_needs') IS NULL OR json_type(payload, '$.deep_needs') = 'NULL' OR coalesce(json_extract_string(payload, '$.deep_needs'), '') = '' THEN CAST([] AS VARCHAR[]) ELSE [json_extract_string(payload, '$.deep_needs')] END AS needs, CASE WHEN json_type(payload, '$.purchase_signals') = 'ARRAY' THEN json_extract_string(payload, '$.purchase_signals' || '[*]') WHEN json_type(payload, '$.purchase_signals') IS NULL OR json_type(payload, '$.purchase_signals') = 'NULL' OR coalesce(json_extract_string(payload, '$.purchase_signals'), '') = '' THEN CAST([] AS VARCHAR[]) ELSE [json_extract_string(payload, '$.purchase_signals')] END AS priorities,
           coalesce(json_extract_string(payload, '$.purchase_urgency'), '') AS urgency,
           coalesce(json_extract_string(payload, '$.urgency_reason'), '') AS reason,
           coalesce(json_extract_string(payload, '$.summary'), '') AS key_insight,
           coalesce(json_extract_string(payload, '$.decision_key'), '') AS decision_key
    FROM li)
SELECT customer_id, needs, priorities,
       CASE WHEN reason <> '' THEN urgency || '：' || reason ELSE urgency END AS purchase_intent,
       needs[1:2] AS headline_needs,
       CASE WHEN len(needs) <= 2 THEN array_to_string(needs, '、') ELSE array_to_string(needs[3:], '、') END AS latent_needs,
       key_insight, decision_key
FROM v
