-- Span depth by recursion from root spans; repeated ids, loops and their subtrees get null.
WITH RECURSIVE s AS (
    SELECT trace_id, unnest(spans) AS sp, unnest(range(len(spans))) AS pos FROM traces),
k AS (
    SELECT trace_id, sp.span_id AS span_id, arg_min(sp.name, pos) AS name, arg_min(sp.parent_span_id, pos) AS parent,
           count(*) AS n
    FROM s GROUP BY trace_id, sp.span_id),
u AS (SELECT * FROM k WHERE n = 1),
d(trace_id, span_id, depth) AS (
    SELECT u.trace_id, u.span_id, 0 FROM u
    WHERE u.parent IS NULL OR NOT EXISTS (SELECT 1 FROM k WHERE k.trace_id = u.trace_id AND k.span_id = u.parent)
    UNION ALL
    SELECT u.trace_id, u.span_id, d.depth + 1 FROM u JOIN d ON u.trace_id = d.trace_id AND u.parent = d.span_id)
SELECT k.trace_id, k.span_id, k.name, CAST(d.depth AS INTEGER) AS depth
FROM k LEFT JOIN d ON k.trace_id = d.trace_id AND k.span_id = d.span_id
