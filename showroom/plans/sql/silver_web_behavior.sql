-- Browsing summary per opportunity over events once per event id.
WITH e AS (SELECT DISTINCT * FROM web_events WHERE sf_opportunity_id IS NOT NULL),
dev AS (
    SELECT sf_opportunity_id, device_type,
           row_number() OVER (PARTITION BY sf_opportunity_id ORDER BY count(*) DESC, device_type COLLATE "C") AS i
    FROM e GROUP BY sf_opportunity_id, device_type)
SELECT e.sf_opportunity_id, CAST(count(*) AS BIGINT) AS total_events,
       CAST(count(DISTINCT session_id) AS BIGINT) AS session_count,
       CAST(count(*) FILTER (WHERE event_type = 'search') AS BIGINT) AS search_count,
       CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS view_count,
       CAST(count(*) FILTER (WHERE event_type = 'click') AS BIGINT) AS click_count,
       CAST(count(*) FILTER (WHERE event_type = 'favorite') AS BIGINT) AS favorite_count,
       CAST(count(DISTINCT vehicle_key) FILTER (WHERE vehicle_key <> '') AS BIGINT) AS unique_vehicles_viewed,
       coalesce(array_to_string(list_sort(list(DISTINCT vehicle_name) FILTER (WHERE vehicle_name <> '')), ', '), '') AS viewed_vehicles,
       coalesce(array_to_string(list_sort(list(DISTINCT search_keyword) FILTER (WHERE search_keyword <> '')), ', '), '') AS search_keywords,
       min(d.device_type) AS primary_device,
       min(try_strptime(event_timestamp, '%Y-%m-%dT%H:%M:%S')) AS first_event_at,
       max(try_strptime(event_timestamp, '%Y-%m-%dT%H:%M:%S')) AS last_event_at
FROM e JOIN dev d ON d.sf_opportunity_id = e.sf_opportunity_id AND d.i = 1
GROUP BY e.sf_opportunity_id
