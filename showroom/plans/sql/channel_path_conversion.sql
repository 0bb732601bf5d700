-- Order in which deals first used each channel, with the outcome of the deals.
WITH d AS (
    SELECT sf_opportunity_id AS id, stage,
           CASE WHEN stage IN ('won', 'lost') THEN CAST(try_strptime(close_date, '%Y-%m-%d') AS DATE) END AS closed
    FROM (SELECT DISTINCT * FROM opportunities)),
c AS (
    SELECT sf_opportunity_id AS id, 1 AS place, 'web' AS channel, CAST(try_strptime(event_timestamp, '%Y-%m-%dT%H:%M:%S') AS DATE) AS day FROM web_events
    UNION ALL
    SELECT max(sf_opportunity_id), 2, 'chat', CAST(min(try_strptime(sent_at, '%Y-%m-%dT%H:%M:%S')) AS DATE) FROM chat_messages GROUP BY conversation_id
    UNION ALL
    SELECT sf_opportunity_id, 3, 'call', CAST(coalesce(try_strptime(call_date, '%Y-%m-%d'), try_strptime(call_date, '%Y-%m-%dT%H:%M:%S')) AS DATE) FROM call_logs
    UNION ALL
    SELECT sf_opportunity_id, 4, 'visit', CAST(coalesce(try_strptime(visit_date, '%Y-%m-%d'), try_strptime(visit_date, '%Y-%m-%dT%H:%M:%S')) AS DATE)
    FROM visit_transcripts),
f AS (
    SELECT d.id, c.place, c.channel, min(c.day) AS day FROM d JOIN c ON c.id = d.id
    WHERE c.day IS NOT NULL AND (d.closed IS NULL OR c.day <= d.closed) GROUP BY ALL),
p AS (SELECT id, string_agg(channel, ' > ' ORDER BY day, place) AS path FROM f GROUP BY id),
g AS (
    SELECT coalesce(path, '') AS path, count(*) AS deals, count(*) FILTER (WHERE stage = 'won') AS won, count(*) FILTER (WHERE stage = 'lost') AS lost
    FROM d LEFT JOIN p ON p.id = d.id GROUP BY 1)
SELECT *, CASE WHEN won + lost > 0 THEN CAST((won * 2000 + won + lost) // (2 * (won + lost)) AS DOUBLE) / 10 END AS win_rate FROM g
