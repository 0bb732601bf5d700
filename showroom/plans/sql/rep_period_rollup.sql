-- Deals, wins, revenue and attainment of a 10,000,000-yen monthly target per rep and period.
WITH m AS (
    SELECT sales_rep_id, year(sale_date) AS year, quarter(sale_date) AS quarter, month(sale_date) AS month,
           count(*) AS deals, count(*) FILTER (WHERE outcome = 'won') AS won,
           coalesce(sum(sale_price) FILTER (WHERE outcome = 'won'), 0) AS revenue
    FROM sales_results WHERE sale_date < DATE '2026-04-20' GROUP BY ALL),
g AS (
    SELECT sales_rep_id, year, quarter, month, sum(deals) AS deals, sum(won) AS won, sum(revenue) AS revenue,
           count(*) AS months, grouping(year, quarter, month) AS g
    FROM m GROUP BY GROUPING SETS ((sales_rep_id, year, quarter, month), (sales_rep_id, year, quarter),
                                  (sales_rep_id, year), (sales_rep_id)))
SELECT sales_rep_id,
       CASE g WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       CAST(year AS INTEGER) AS year, CAST(quarter AS INTEGER) AS quarter, CAST(month AS INTEGER) AS month,
       CAST(deals AS BIGINT) AS deals, CAST(won AS BIGINT) AS won, CAST(revenue AS BIGINT) AS revenue,
       CAST(months * 10000000 AS BIGINT) AS target,
       CAST((2000 * CAST(revenue AS HUGEINT) + months * 10000000) // (2 * months * 10000000) AS DOUBLE) / 10 AS attainment_pct
FROM g
