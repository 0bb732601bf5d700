-- Website funnel per vehicle model over events once per id.
WITH e AS (SELECT DISTINCT * FROM web_events WHERE vehicle_key <> ''),
a AS (
    SELECT vehicle_key, count(*) FILTER (WHERE event_type = 'view') AS views,
           count(*) FILTER (WHERE event_type = 'click') AS clicks,
           count(*) FILTER (WHERE event_type = 'favorite') AS favorites,
           count(DISTINCT sf_opportunity_id) AS visitors
    FROM e GROUP BY vehicle_key)
SELECT vehicle_key, CAST(views AS BIGINT) AS views, CAST(clicks AS BIGINT) AS clicks, CAST(favorites AS BIGINT) AS favorites,
       CAST(visitors AS BIGINT) AS visitors,
       CASE WHEN views > 0 THEN CAST((2000 * CAST(clicks AS HUGEINT) + views) // (2 * views) AS DOUBLE) / 10 END AS view_to_click_pct,
       CASE WHEN clicks > 0 THEN CAST((2000 * CAST(favorites AS HUGEINT) + clicks) // (2 * clicks) AS DOUBLE) / 10 END AS click_to_favorite_pct
FROM a
