-- JSON object of each model answer: fenced block, else first '{' to last '}'.
WITH c AS (
    SELECT output_id, customer_id, kind, generated_at,
           CASE WHEN raw_text IS NULL THEN NULL
                WHEN regexp_matches(raw_text, '```[A-Za-z0-9_+-]*[ \t]*\r?\n') THEN
                     CASE WHEN regexp_matches(raw_text, '(?s)```[A-Za-z0-9_+-]*[ \t]*\r?\n(.*?)```')
                          THEN regexp_extract(raw_text, '(?s)```[A-Za-z0-9_+-]*[ \t]*\r?\n(.*?)```', 1) END
                WHEN regexp_matches(raw_text, '(?s)\{.*\}') THEN regexp_extract(raw_text, '(?s)(\{.*\})', 1)
           END AS cand
    FROM model_outputs),
t AS (SELECT *, regexp_replace(cand, '^\s+|\s+$', '', 'g') AS tc FROM c)
SELECT output_id, customer_id, kind, generated_at,
       coalesce(ok, false) AS parsed_ok, CASE WHEN ok THEN tc END AS payload
FROM (SELECT *, CASE WHEN json_valid(tc) THEN json_type(tc::JSON) = 'OBJECT' END AS ok FROM t)
