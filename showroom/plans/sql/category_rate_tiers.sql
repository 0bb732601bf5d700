-- Category win rates of each scope's latest month labelled strong, average or weak.
WITH base AS (SELECT * FROM sales_results WHERE sale_date < DATE '2026-04-20'),
scoped AS (
    SELECT sales_rep_email AS scope, sale_date, outcome, vehicle_category FROM base WHERE sales_rep_email IS NOT NULL
    UNION ALL
    SELECT 'ALL', sale_date, outcome, vehicle_category FROM base),
latest AS (SELECT scope, date_trunc('month', max(sale_date)) AS lm FROM scoped GROUP BY scope),
c AS (
    SELECT s.scope, s.vehicle_category, count(*) AS total, count(*) FILTER (WHERE s.outcome = 'won') AS contracted
    FROM scoped s JOIN latest l ON s.scope = l.scope
    WHERE date_trunc('month', s.sale_date) = l.lm
    GROUP BY s.scope, s.vehicle_category),
r AS (SELECT scope, vehicle_category,
             CAST((2000 * CAST(contracted AS HUGEINT) + total) // (2 * total) AS DOUBLE) / 10 AS rate FROM c)
SELECT scope, vehicle_category, rate,
       CASE WHEN rate >= 30 THEN 'strong' WHEN rate >= 20 THEN 'average' ELSE 'weak' END AS tier
FROM r
