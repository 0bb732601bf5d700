-- Deals, wins and mean won price per category before 2026-04-20.
SELECT vehicle_category, CAST(count(*) AS BIGINT) AS deals,
       CAST(count(*) FILTER (WHERE outcome = 'won') AS BIGINT) AS won,
       CAST(avg(sale_price) FILTER (WHERE outcome = 'won') AS DOUBLE) AS avg_won_price
FROM sales_results WHERE sale_date < DATE '2026-04-20'
GROUP BY vehicle_category
