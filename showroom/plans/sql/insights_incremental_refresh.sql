-- Latest insight per customer before 2026-03-01, upserted with the latest since then.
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
r AS (SELECT * FROM parsed WHERE kind = 'insight'),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY generated_at DESC, output_id COLLATE "C" DESC) AS i
                     FROM r WHERE generated_at < TIMESTAMPTZ '2026-03-01 00:00:00+00') WHERE i = 1),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY generated_at DESC, output_id COLLATE "C" DESC) AS i
                     FROM r WHERE generated_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00') WHERE i = 1)
SELECT customer_id, output_id, generated_at, false AS from_source FROM t WHERE customer_id NOT IN (SELECT customer_id FROM s)
UNION ALL
SELECT customer_id, output_id, generated_at, true FROM s
