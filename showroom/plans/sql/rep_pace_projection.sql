-- Month-to-date pace, projection and win-rate change per scope.
WITH base AS (SELECT * FROM sales_results WHERE sale_date < DATE '2026-04-20'),
scoped AS (
    SELECT sales_rep_email AS scope, sale_date, outcome FROM base WHERE sales_rep_email IS NOT NULL
    UNION ALL
    SELECT 'ALL', sale_date, outcome FROM base),
m AS (
    SELECT scope, CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS total,
           count(*) FILTER (WHERE outcome = 'won') AS won, max(day(sale_date)) AS max_day
    FROM scoped GROUP BY scope, month),
ranked AS (SELECT *, row_number() OVER (PARTITION BY scope ORDER BY month DESC) AS i FROM m),
rates AS (
    SELECT scope, count(*) AS n,
           max(CASE WHEN i = 1 THEN CAST((2000 * CAST(won AS HUGEINT) + total) // (2 * total) AS DECIMAL(10,1)) / 10 END) AS r1,
           max(CASE WHEN i = 2 THEN CAST((2000 * CAST(won AS HUGEINT) + total) // (2 * total) AS DECIMAL(10,1)) / 10 END) AS r2
    FROM ranked WHERE i <= 2 GROUP BY scope),
cur AS (SELECT scope, month AS cm, won AS cur_won, max_day AS cur_max FROM ranked WHERE i = 1),
pair AS (
    SELECT c.*, p.won AS prev_won, coalesce(p.max_day, 0) AS prev_max,
           coalesce((SELECT count(*) FROM scoped s WHERE s.scope = c.scope AND s.outcome = 'won'
                     AND date_trunc('month', s.sale_date) = c.cm - INTERVAL 1 MONTH
                     AND day(s.sale_date) <= c.cur_max), 0) AS prev_same
    FROM cur c LEFT JOIN m p ON p.scope = c.scope AND p.month = c.cm - INTERVAL 1 MONTH),
calc AS (
    SELECT *, CAST((2 * CAST(cur_won AS HUGEINT) * day(last_day(cm)) + cur_max) // (2 * cur_max) AS BIGINT) AS projected
    FROM pair)
SELECT c.scope, c.cm AS current_month, CAST(c.cur_max AS INTEGER) AS cur_max_day,
       CAST(c.cur_won AS BIGINT) AS cur_to_date, CAST(c.prev_same AS BIGINT) AS prev_to_same_day,
       CASE WHEN c.prev_same <> 0 THEN
           sign(c.cur_won - c.prev_same) * CAST((2000 * abs(CAST(c.cur_won - c.prev_same AS HUGEINT)) + c.prev_same)
                                                 // (2 * c.prev_same) AS DOUBLE) / 10 END AS same_period_diff_pct,
       c.projected AS projected_total,
       CAST(c.prev_won AS BIGINT) AS last_month_total,
       c.projected >= c.prev_won AS on_track,
       CASE WHEN r.n = 2 THEN CAST(r.r1 - r.r2 AS DOUBLE) END AS rate_diff
FROM calc c JOIN rates r ON c.scope = r.scope
