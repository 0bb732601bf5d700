-- Per region: stores, deals, wins, overall and mean-of-stores win rate before 2026-04-20.
WITH st AS (
    SELECT region, store_name, count(*) AS deals, count(*) FILTER (WHERE outcome = 'won') AS won
    FROM sales_results WHERE sale_date < DATE '2026-04-20' GROUP BY region, store_name)
SELECT region, CAST(count(*) AS BIGINT) AS stores, CAST(sum(deals) AS BIGINT) AS deals, CAST(sum(won) AS BIGINT) AS won,
       CAST((2000 * CAST(sum(won) AS HUGEINT) + sum(deals)) // (2 * sum(deals)) AS DOUBLE) / 10 AS overall_win_rate,
       round(avg(CAST(won AS DECIMAL(20,0)) * 100 / deals), 1) AS mean_store_win_rate
FROM st GROUP BY region
