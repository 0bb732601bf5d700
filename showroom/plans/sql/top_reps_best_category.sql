-- Top three reps by wins this month (2026-04-01 .. 2026-04-19) and their best category.
WITH w AS (SELECT * FROM sales_results
           WHERE sale_date >= date_trunc('month', DATE '2026-04-20' - INTERVAL 1 DAY) AND sale_date < DATE '2026-04-20'),
reps AS (
    SELECT sales_rep_id, max(sales_rep_name) AS rep_name, count(*) FILTER (WHERE outcome = 'won') AS wins,
           coalesce(sum(sale_price) FILTER (WHERE outcome = 'won'), 0) AS revenue
    FROM w GROUP BY sales_rep_id),
top AS (SELECT *, row_number() OVER (ORDER BY wins DESC, revenue DESC, sales_rep_id) AS rank FROM reps),
cats AS (
    SELECT sales_rep_id, vehicle_category, count(*) AS n,
           row_number() OVER (PARTITION BY sales_rep_id ORDER BY count(*) DESC, vehicle_category) AS i
    FROM w WHERE outcome = 'won' GROUP BY sales_rep_id, vehicle_category)
SELECT CAST(t.rank AS INTEGER) AS rank, t.sales_rep_id, t.rep_name, CAST(t.wins AS BIGINT) AS wins,
       CAST(t.revenue AS BIGINT) AS revenue, c.vehicle_category AS best_category,
       CAST(coalesce(c.n, 0) AS BIGINT) AS best_category_wins
FROM top t LEFT JOIN cats c ON c.sales_rep_id = t.sales_rep_id AND c.i = 1
WHERE t.rank <= 3
