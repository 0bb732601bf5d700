-- Two latest months per scope (each rep email, and ALL) before 2026-04-20.
WITH base AS (SELECT * FROM sales_results WHERE sale_date < DATE '2026-04-20'),
scoped AS (
    SELECT sales_rep_email AS scope, sale_date, outcome, sale_price FROM base WHERE sales_rep_email IS NOT NULL
    UNION ALL
    SELECT 'ALL', sale_date, outcome, sale_price FROM base),
m AS (
    SELECT scope, CAST(date_trunc('month', sale_date) AS DATE) AS month,
           CAST(count(*) AS BIGINT) AS total,
           CAST(count(*) FILTER (WHERE outcome = 'won') AS BIGINT) AS contracted,
           CAST(count(*) FILTER (WHERE outcome = 'lost') AS BIGINT) AS lost,
           CAST(count(*) FILTER (WHERE outcome = 'in_progress') AS BIGINT) AS in_progress,
           CAST(sum(sale_price) FILTER (WHERE outcome = 'won') AS HUGEINT) AS won_amount
    FROM scoped GROUP BY scope, month),
r AS (SELECT *, row_number() OVER (PARTITION BY scope ORDER BY month DESC) AS i FROM m)
SELECT scope, month, total, contracted, lost, in_progress,
       CAST((2000 * CAST(contracted AS HUGEINT) + total) // (2 * total) AS DOUBLE) / 10 AS contract_rate,
       CASE WHEN contracted > 0 THEN CAST((2 * won_amount + contracted) // (2 * contracted) AS BIGINT) END AS avg_amount
FROM r WHERE i <= 2
