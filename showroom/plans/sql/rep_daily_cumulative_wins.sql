-- Cumulative wins by day: each scope's latest month against the calendar month before.
WITH base AS (SELECT * FROM sales_results WHERE sale_date < DATE '2026-04-20'),
scoped AS (
    SELECT sales_rep_email AS scope, sale_date, outcome FROM base WHERE sales_rep_email IS NOT NULL
    UNION ALL
    SELECT 'ALL', sale_date, outcome FROM base),
cur AS (SELECT scope, date_trunc('month', max(sale_date)) AS cm FROM scoped GROUP BY scope),
bounds AS (
    SELECT c.scope, c.cm, c.cm - INTERVAL 1 MONTH AS pm,
           (SELECT max(day(s.sale_date)) FROM scoped s WHERE s.scope = c.scope AND date_trunc('month', s.sale_date) = c.cm) AS cur_max,
           coalesce((SELECT max(day(s.sale_date)) FROM scoped s WHERE s.scope = c.scope
                     AND date_trunc('month', s.sale_date) = c.cm - INTERVAL 1 MONTH), 0) AS prev_max
    FROM cur c),
days AS (SELECT b.*, d.day FROM bounds b, range(1, greatest(b.cur_max, b.prev_max) + 1) d(day))
SELECT d.scope, CAST(d.day AS INTEGER) AS day,
       CASE WHEN d.day <= d.cur_max THEN CAST((SELECT count(*) FROM scoped s WHERE s.scope = d.scope AND s.outcome = 'won'
            AND date_trunc('month', s.sale_date) = d.cm AND day(s.sale_date) <= d.day) AS BIGINT) END AS current,
       CASE WHEN d.day <= d.prev_max THEN CAST((SELECT count(*) FROM scoped s WHERE s.scope = d.scope AND s.outcome = 'won'
            AND date_trunc('month', s.sale_date) = d.pm AND day(s.sale_date) <= d.day) AS BIGINT) END AS last_month
FROM days d
