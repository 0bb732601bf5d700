-- Events once per id with a parsable ISO event time.
SELECT event_id, sf_opportunity_id, session_id, event_type, vehicle_key, vehicle_name, search_keyword, device_type,
       try_strptime(event_timestamp, '%Y-%m-%dT%H:%M:%S') AS event_time,
       CAST(try_strptime(event_timestamp, '%Y-%m-%dT%H:%M:%S') AS DATE) AS event_date
FROM (SELECT DISTINCT * FROM web_events)
WHERE try_strptime(event_timestamp, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
