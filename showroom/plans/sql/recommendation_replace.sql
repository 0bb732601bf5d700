-- Recommendation sets before 2026-03-01 replaced per customer by the newest set since then.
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
r AS (SELECT * FROM parsed WHERE kind = 'recommendation'),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY generated_at DESC, output_id COLLATE "C" DESC) AS i
                     FROM r WHERE generated_at < TIMESTAMPTZ '2026-03-01 00:00:00+00') WHERE i = 1),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY generated_at DESC, output_id COLLATE "C" DESC) AS i
                     FROM r WHERE generated_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00') WHERE i = 1),
items AS (
    SELECT x.side, x.customer_id, json_extract(x.payload, '$.recommendations[' || (k.k - 1) || ']') AS item
    FROM (SELECT 't' AS side, customer_id, payload FROM t UNION ALL SELECT 's', customer_id, payload FROM s) x, range(1, 4) k(k)
    WHERE k.k <= coalesce(json_array_length(json_extract(x.payload, '$.recommendations')), 0)),
rows AS (
    SELECT side, customer_id,
           coalesce(TRY_CAST(trunc(TRY_CAST(json_extract_string(item, '$.rank') AS DOUBLE)) AS INTEGER), 0) AS rank,
           json_extract_string(item, '$.vehicle_key') AS vehicle_key,
           coalesce(TRY_CAST(trunc(TRY_CAST(json_extract_string(item, '$.match_score') AS DOUBLE)) AS INTEGER), 0) AS match_score
    FROM items WHERE json_extract_string(item, '$.vehicle_key') IN (SELECT vehicle_key FROM vehicle_inventory))
SELECT customer_id, rank, vehicle_key, match_score FROM rows
WHERE side = 't' AND customer_id NOT IN (SELECT customer_id FROM s)
UNION ALL
SELECT customer_id, rank, vehicle_key, match_score FROM rows WHERE side = 's'
