-- One-minute buckets whose error rate exceeds five percent.
WITH m AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, make_timestamp(timestamp_ms * 1000)) AS bucket_start,
           CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE status = 'ERROR') AS BIGINT) AS error_count
    FROM traces GROUP BY 1)
SELECT bucket_start, requests, error_count, error_count / requests AS error_rate FROM m
WHERE error_count / requests > 0.05
