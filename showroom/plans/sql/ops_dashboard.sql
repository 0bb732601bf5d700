-- One-row operations summary.
WITH l AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY trace_id ORDER BY evaluated_at DESC NULLS LAST, rating DESC NULLS LAST,
               feedback COLLATE "C" DESC NULLS LAST, ground_truth COLLATE "C" DESC NULLS LAST,
               evaluator COLLATE "C" DESC NULLS LAST) AS i
        FROM (SELECT DISTINCT * FROM human_evaluations)) WHERE i = 1 AND rating IS NOT NULL),
t AS (
    SELECT count(*) AS total, count(*) FILTER (WHERE status = 'OK') AS ok, count(*) FILTER (WHERE status = 'ERROR') AS error,
           avg(CAST(execution_time_ms AS DECIMAL(20,0))) FILTER (WHERE status = 'OK') AS lat,
           CAST(coalesce(sum(response.usage.total_tokens) FILTER (WHERE status = 'OK'), 0) AS BIGINT) AS total_tokens,
           count(*) FILTER (WHERE contains(coalesce(tags['trace_name'], ''), 'recommendation')) AS ur,
           count(*) FILTER (WHERE contains(coalesce(tags['trace_name'], ''), 'insight')) AS ui,
           count(*) FILTER (WHERE contains(coalesce(tags['trace_name'], ''), 'chat')) AS uc
    FROM traces)
SELECT CAST(total AS BIGINT) AS total, CAST(ok AS BIGINT) AS ok, CAST(error AS BIGINT) AS error,
       CASE WHEN total > 0 THEN error / total ELSE 0 END AS error_rate,
       coalesce(CAST(round(lat, 1) AS DOUBLE), 0) AS avg_latency_ms, total_tokens,
       CAST(round(CAST(total_tokens AS DECIMAL(20,0)) * CAST(0.000015 AS DECIMAL(10,6)), 4) AS DOUBLE) AS estimated_cost_usd,
       CAST((SELECT count(*) FROM l) AS BIGINT) AS evaluations,
       coalesce((SELECT CAST(round(avg(CAST(rating AS DECIMAL(20,0))), 2) AS DOUBLE) FROM l), 0) AS avg_rating,
       CAST(ur AS BIGINT) AS usage_recommendation, CAST(ui AS BIGINT) AS usage_insight, CAST(uc AS BIGINT) AS usage_chat,
       CAST((SELECT count(*) FROM quality_logs WHERE needs_review) AS BIGINT) AS alert_count
FROM t
