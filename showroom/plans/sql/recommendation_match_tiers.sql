-- Match-score tier of each recommendation (template top three under budget, or the model's set).
WITH o AS (SELECT DISTINCT * FROM opportunities),
prof AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                   ORDER BY try_strptime(created_date, '%Y-%m-%d') DESC NULLS LAST, sf_opportunity_id COLLATE "C" DESC) AS i
                   FROM o) WHERE i = 1),
budgets AS (SELECT customer_id, coalesce(nullif(budget_max, 0), nullif(budget, 0), 0) AS b FROM prof),
inv AS (SELECT *, coalesce(price, 0) AS p FROM vehicle_inventory),
fit AS (
    SELECT bu.customer_id, v.vehicle_id, v.vehicle_key, v.vehicle_name,
           row_number() OVER (PARTITION BY bu.customer_id ORDER BY v.p DESC, v.vehicle_id COLLATE "C") AS rank
    FROM budgets bu JOIN inv v ON v.p <= bu.b),
cheap AS (SELECT vehicle_id, vehicle_key, vehicle_name, row_number() OVER (ORDER BY p, vehicle_id COLLATE "C") AS rank FROM inv),
tmpl AS (
    SELECT customer_id, rank, vehicle_id, vehicle_key, vehicle_name, false AS is_fallback FROM fit WHERE rank <= 3
    UNION ALL
    SELECT bu.customer_id, c.rank, c.vehicle_id, c.vehicle_key, c.vehicle_name, true
    FROM budgets bu JOIN cheap c ON c.rank <= 3
    WHERE NOT EXISTS (SELECT 1 FROM fit f WHERE f.customer_id = bu.customer_id)),
cand AS (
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
lm AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY generated_at DESC, output_id COLLATE "C" DESC) AS i
                   FROM parsed WHERE kind = 'recommendation') WHERE i = 1 AND customer_id IN (SELECT customer_id FROM prof)),
items AS (
    SELECT lm.customer_id, json_extract(lm.payload, '$.recommendations[' || (r.k - 1) || ']') AS item
    FROM lm, range(1, 4) r(k)
    WHERE r.k <= coalesce(json_array_length(json_extract(lm.payload, '$.recommendations')), 0)),
model AS (
    SELECT customer_id,
           coalesce(TRY_CAST(trunc(TRY_CAST(json_extract_string(item, '$.rank') AS DOUBLE)) AS INTEGER), 0) AS rank,
           json_extract_string(item, '$.vehicle_key') AS vehicle_key, json_extract_string(item, '$.vehicle_name') AS vehicle_name,
           coalesce(TRY_CAST(trunc(TRY_CAST(json_extract_string(item, '$.match_score') AS DOUBLE)) AS INTEGER), 0) AS match_score
    FROM items),
recs AS (
    SELECT customer_id, CAST(rank AS INTEGER) AS rank, 'template' AS source, vehicle_id, vehicle_key, vehicle_name,
           CAST(greatest(60, 90 - 7 * (rank - 1)) AS INTEGER) AS match_score, is_fallback
    FROM tmpl WHERE customer_id NOT IN (SELECT customer_id FROM lm)
    UNION ALL
    SELECT customer_id, rank, 'model', CAST(NULL AS VARCHAR), vehicle_key, vehicle_name, match_score, false FROM model)
SELECT customer_id, rank, match_score,
       CASE WHEN match_score IS NULL THEN NULL WHEN match_score >= 80 THEN 'high' WHEN match_score >= 60 THEN 'mid' ELSE 'low' END AS match_tier
FROM recs
