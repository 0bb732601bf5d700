-- Deals by lead source with the win rate over closed deals.
WITH d AS (SELECT DISTINCT * FROM opportunities),
a AS (
    SELECT lead_source, count(*) AS deals, count(*) FILTER (WHERE stage IS NULL OR stage NOT IN ('won', 'lost')) AS open,
           count(*) FILTER (WHERE stage = 'won') AS won, count(*) FILTER (WHERE stage = 'lost') AS lost
    FROM d GROUP BY lead_source)
SELECT lead_source, CAST(deals AS BIGINT) AS deals, CAST(open AS BIGINT) AS open, CAST(won AS BIGINT) AS won,
       CAST(lost AS BIGINT) AS lost,
       CASE WHEN won + lost > 0 THEN CAST((2000 * CAST(won AS HUGEINT) + won + lost) // (2 * (won + lost)) AS DOUBLE) / 10 END AS win_rate
FROM a
