-- Every tenth one-minute bucket (0-based) plus the last.
WITH m AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, make_timestamp(timestamp_ms * 1000)) AS bucket_start, CAST(count(*) AS BIGINT) AS requests
    FROM traces GROUP BY 1),
p AS (SELECT *, row_number() OVER (ORDER BY bucket_start) - 1 AS position, count(*) OVER () AS n FROM m)
SELECT bucket_start, requests, CAST(position AS BIGINT) AS position FROM p WHERE position % 10 = 0 OR position = n - 1
