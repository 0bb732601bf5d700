-- Twelve stores with most won revenue, with the store count.
WITH s AS (
    SELECT store_name, CAST(coalesce(sum(sale_price) FILTER (WHERE outcome = 'won'), 0) AS BIGINT) AS revenue
    FROM sales_results GROUP BY store_name),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, store_name COLLATE "C") AS i, count(*) OVER () AS total_stores FROM s)
SELECT store_name, revenue, CAST(total_stores AS BIGINT) AS total_stores, total_stores > 12 AS truncated FROM r WHERE i <= 12
