-- Request metrics per one-minute bucket.
SELECT time_bucket(INTERVAL 1 MINUTE, make_timestamp(timestamp_ms * 1000)) AS bucket_start,
       CAST(count(*) AS BIGINT) AS requests, avg(execution_time_ms)::DOUBLE AS avg_latency_ms,
       quantile_cont(execution_time_ms, 0.5) AS p50_latency_ms, quantile_cont(execution_time_ms, 0.95) AS p95_latency_ms,
       quantile_cont(execution_time_ms, 0.99) AS p99_latency_ms,
       CAST(count(*) FILTER (WHERE status = 'ERROR') AS BIGINT) AS error_count,
       CAST(coalesce(sum(response.usage.total_tokens), 0) AS BIGINT) AS token_throughput
FROM traces GROUP BY 1
