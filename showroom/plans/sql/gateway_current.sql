-- Gateway health at 2026-04-20 00:00 UTC over the preceding hour.
WITH m AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, make_timestamp(timestamp_ms * 1000)) AS b, count(*) AS requests,
           avg(execution_time_ms) AS lat, quantile_cont(execution_time_ms, 0.5) AS p50,
           quantile_cont(execution_time_ms, 0.95) AS p95, quantile_cont(execution_time_ms, 0.99) AS p99,
           count(*) FILTER (WHERE status = 'ERROR') AS errors, coalesce(sum(response.usage.total_tokens), 0) AS tokens
    FROM traces
    WHERE make_timestamp(timestamp_ms * 1000) >= TIMESTAMP '2026-04-19 23:00:00'
      AND make_timestamp(timestamp_ms * 1000) < TIMESTAMP '2026-04-20 00:00:00'
    GROUP BY 1),
l5 AS (SELECT * FROM m WHERE b >= TIMESTAMP '2026-04-19 23:55:00')
SELECT coalesce((SELECT sum(requests) FROM l5), 0) / 5.0 AS requests_per_minute,
       coalesce((SELECT sum(lat) FROM l5), 0) / 5.0 AS avg_latency_ms,
       coalesce((SELECT sum(p50) FROM l5), 0) / 5.0 AS p50_latency_ms,
       coalesce((SELECT sum(p95) FROM l5), 0) / 5.0 AS p95_latency_ms,
       coalesce((SELECT sum(p99) FROM l5), 0) / 5.0 AS p99_latency_ms,
       coalesce((SELECT sum(errors) / nullif(sum(requests), 0) FROM l5), 0) AS error_rate,
       CAST(coalesce((SELECT sum(requests) FROM m), 0) AS BIGINT) AS total_requests_1h,
       CAST(coalesce((SELECT sum(tokens) FROM m), 0) AS BIGINT) AS total_tokens_1h,
       coalesce((SELECT sum(tokens) FROM m), 0) * 0.000015 AS estimated_cost_1h_usd,
       coalesce((SELECT sum(tokens) FROM m), 0) * 0.000015 * 24 AS daily_cost_usd
