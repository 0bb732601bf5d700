-- Monthly SUV deals, wins and revenue before 2026-04-20 with the change in wins.
WITH m AS (
    SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS deals,
           CAST(count(*) FILTER (WHERE outcome = 'won') AS BIGINT) AS won,
           CAST(coalesce(sum(sale_price) FILTER (WHERE outcome = 'won'), 0) AS BIGINT) AS revenue
    FROM sales_results WHERE vehicle_category = 'SUV' AND sale_date < DATE '2026-04-20' GROUP BY 1),
p AS (
    SELECT m.*, CASE WHEN m.month = (SELECT min(month) FROM m) THEN NULL ELSE coalesce(q.won, 0) END AS prev_won
    FROM m LEFT JOIN m q ON q.month = CAST(m.month - INTERVAL 1 MONTH AS DATE))
SELECT month, deals, won, revenue, CAST(prev_won AS BIGINT) AS prev_won,
       CASE WHEN prev_won > 0 THEN sign(won - prev_won)
            * CAST((2000 * abs(CAST(won - prev_won AS HUGEINT)) + prev_won) // (2 * prev_won) AS DOUBLE) / 10 END AS won_change_pct
FROM p
