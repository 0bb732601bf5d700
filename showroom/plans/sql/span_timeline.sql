-- One row per span with duration, width share, severity and tree depth.
WITH RECURSIVE s AS (
    SELECT trace_id, execution_time_ms AS total, unnest(spans) AS sp, unnest(range(len(spans))) AS pos FROM traces),
k AS (
    SELECT trace_id, sp.span_id AS span_id, arg_min(sp.parent_span_id, pos) AS parent, count(*) AS n
    FROM s GROUP BY trace_id, sp.span_id),
u AS (SELECT * FROM k WHERE n = 1),
d(trace_id, span_id, depth) AS (
    SELECT u.trace_id, u.span_id, 0 FROM u
    WHERE u.parent IS NULL OR NOT EXISTS (SELECT 1 FROM k WHERE k.trace_id = u.trace_id AND k.span_id = u.parent)
    UNION ALL
    SELECT u.trace_id, u.span_id, d.depth + 1 FROM u JOIN d ON u.trace_id = d.trace_id AND u.parent = d.span_id)
SELECT s.trace_id, CAST(s.pos AS INTEGER) AS position, s.sp.span_id AS span_id, s.sp.name AS name,
       CAST(s.sp.end_time_ms - s.sp.start_time_ms AS BIGINT) AS duration_ms,
       CASE WHEN s.total <= 0 THEN 100.0
            ELSE greatest((s.sp.end_time_ms - s.sp.start_time_ms) / s.total * 100, 3.0) END AS width_pct,
       CASE WHEN s.sp.status = 'ERROR' THEN 'error'
            WHEN s.sp.status = 'WARNING' OR list_contains(map_keys(s.sp.attributes), 'warning') THEN 'warning'
            ELSE 'ok' END AS severity,
       CAST(d.depth AS INTEGER) AS depth
FROM s LEFT JOIN d ON s.trace_id = d.trace_id AND s.sp.span_id = d.span_id
