-- Loss reasons in each scope's latest month, with integer share of the scope's total.
WITH base AS (SELECT * FROM sales_results WHERE sale_date < DATE '2026-04-20'),
scoped AS (
    SELECT sales_rep_email AS scope, sale_date, outcome, loss_reason FROM base WHERE sales_rep_email IS NOT NULL
    UNION ALL
    SELECT 'ALL', sale_date, outcome, loss_reason FROM base),
latest AS (SELECT scope, date_trunc('month', max(sale_date)) AS lm FROM scoped GROUP BY scope),
c AS (
    SELECT s.scope, s.loss_reason, CAST(count(*) AS BIGINT) AS cnt
    FROM scoped s JOIN latest l ON s.scope = l.scope
    WHERE date_trunc('month', s.sale_date) = l.lm AND s.outcome = 'lost'
      AND s.loss_reason IS NOT NULL AND s.loss_reason <> ''
    GROUP BY s.scope, s.loss_reason)
SELECT scope, loss_reason, cnt,
       CAST((200 * CAST(cnt AS HUGEINT) + sum(cnt) OVER (PARTITION BY scope))
            // (2 * sum(cnt) OVER (PARTITION BY scope)) AS INTEGER) AS share_pct
FROM c
