-- Interest events, distinct viewers and sessions per day and model (exact counts).
SELECT CAST(try_strptime(event_timestamp, '%Y-%m-%dT%H:%M:%S') AS DATE) AS event_date, vehicle_key,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT sf_opportunity_id) AS BIGINT) AS viewers,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions
FROM (SELECT DISTINCT * FROM web_events)
WHERE try_strptime(event_timestamp, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
  AND event_type IN ('view', 'click', 'favorite') AND vehicle_key <> ''
GROUP BY 1, 2
